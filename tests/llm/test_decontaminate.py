import random
import re

import pytest

from marquee.llm import decontaminate as dc

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items, n=13):
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        iw = words_of(item)
        k = min(n, len(iw))
        for j in range(len(iw) - k + 1 if k else 0):
            for i in range(len(words) - k + 1):
                if words[i:i + k] == iw[j:j + k]:
                    hit |= set(range(i, i + k))
                    if item_id is not None:
                        found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def made_up_case():
    rng = random.Random(2)
    vocab = ["the", "Cat", "sat", "œuvre", "on", "9", "mat", "日本"]
    items = [(i, " ".join(rng.choice(vocab) for _ in range(rng.choice([3, 7, 13, 20, 40])))) for i in range(12)]
    items += [(None, "only nameless"), (99, None), (98, "--"), (5, items[5][1])]
    docs = [None, "", "...", "Only, NAMELESS things"]
    for _ in range(60):
        body = [rng.choice(vocab) for _ in range(rng.randrange(60))]
        if rng.random() < 0.6:
            body[5:5] = re.split(r"\s", items[rng.randrange(12)][1])
        docs.append(rng.choice([" ", ", ", "\n"]).join(body))
    return items, docs


@pytest.mark.parametrize("pass_bytes", [1 << 20, 300])
def test_marks_match_brute_force(make, pass_bytes):
    items, docs = made_up_case()
    marked = dc.mark_contamination(make(list(enumerate(docs)), "doc_id long, text string"),
                                   make(items, "item_id long, text string"), pass_bytes=pass_bytes)
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["hit_items"]) for r in marked.collect()}
    assert got == {i: brute(t, items) for i, t in enumerate(docs)}


def test_removing_documents_and_spans(make):
    passage = " ".join(f"w{i}" for i in range(13))
    docs = make([(1, f"Start. {passage}! End", "a"), (2, "clean text", "b"), (3, None, None),
                 (4, passage + " other" * 400, "c"), (2, "clean text", "b")], "doc_id long, text string, n_hit string")
    items = make([(1, passage)], "item_id long, text string")
    kept = dc.remove_contamination(docs, items).collect()
    assert sorted(r["doc_id"] for r in kept) == [2, 2, 3, 4] and kept[0]["n_hit"] is not None
    cut = {r["doc_id"]: r["text"] for r in dc.remove_contamination(docs, items, action="spans").collect()}
    assert cut == {1: "Start. ! End", 2: "clean text", 3: None, 4: " other" * 400}


@pytest.mark.parametrize("action", ["documents", "spans"])
def test_several_passes_remove_what_one_removes(make, action):
    items, docs = made_up_case()
    table = make([(i, t, "other", None) for i, t in enumerate(docs)], "doc_id long, text string, row string, hit_words int")
    items = make(items, "item_id long, text string")
    once, often = (sorted(map(tuple, dc.remove_contamination(table, items, action=action, pass_bytes=n).collect()))
                   for n in (1 << 20, 300))
    assert once == often and sorted(map(str, once)) != sorted(str((i, t, "other", None)) for i, t in enumerate(docs))


def test_empty_tables(make):
    docs, items = make([(1, "a b")], "doc_id long, text string"), make([], "item_id long, text string")
    assert dc.mark_contamination(docs, items).first()["n_hit"] == 0
    assert dc.mark_contamination(docs.limit(0), items).count() == 0
