import hashlib
import random

import numpy as np

from marquee.llm import periodic_runs


def runs_of(words):
    """Longest stretches with smallest period q and at least max(6, 4 q) words, found period by period."""
    best = {}
    for q in range(1, len(words) // 4 + 1):
        i = q
        while i < len(words):
            start = i - q
            while i < len(words) and words[i] == words[i - q]:
                i += 1
            if i - start >= max(6, 4 * q):
                best.setdefault((start, i), q)
            i += 1
    return sorted((s, e - s, q) for (s, e), q in best.items())


def kept(words, runs):
    return [w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs)]


def made_up_texts():
    rng = random.Random(4)
    texts = [None, "", " \t\n", "one", "x " * 5, "x " * 6, "ab ba " * 4, "Ab ab " * 5, "é\x0bé\x0cé\ré\né\té"]
    for _ in range(400):
        words = []
        for _ in range(rng.randrange(6)):
            base = [rng.choice(["a", "b", "c", "déjà"]) for _ in range(rng.randrange(1, 8))]
            words += (base * rng.randrange(1, 9))[rng.randrange(3):]
        texts.append("  ".join(words))
    return texts + texts[5:8] + ["loop " * 30000, " ".join(map(str, range(40000)))]


def test_runs_equal_a_plain_search(make):
    texts = made_up_texts()
    rows = [(i % 300 if i % 50 else None, t, "other", i) for i, t in enumerate(texts)]
    docs = make(rows, "doc_id int, text string, runs string, n int")
    named = docs.withColumn("doc_id", docs.n)
    got = {r["doc_id"]: r for r in periodic_runs.collapse_runs(named).collect()}
    assert len(got) == len(texts) and periodic_runs.collapse_runs(docs).count() == len(texts)
    found = 0
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        expected = runs_of(words) if len(words) < 30000 else [(0, 30000, 1)] if words[0] == b"loop" else []
        assert [tuple(r) for r in got[i]["runs"]] == expected, text
        found += len(expected)
        if len(words) < 30000:
            assert got[i]["collapsed"].encode() == b" ".join(kept(words, expected))
    assert found > 500 and got[len(texts) - 2]["collapsed"] == "loop"


def test_facts_name_the_longest_run(make):
    text = "start " + "a b " * 4 + "c " * 8 + "d e f " * 3 + "end"
    rows = {r["doc_id"]: r for r in periodic_runs.run_facts(make([(1, text), (2, None)], "doc_id long, text string")).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert tuple(rows[1]) == (1, 2, 1, 8, 2, 4000, sha("1,8,2\n9,8,1\n"), sha("start a b c d e f d e f d e f end"))
    assert tuple(rows[2]) == (2, 0, None, None, None, None, sha(""), sha(""))


def test_many_candidates_are_settled_in_parts(make, monkeypatch):
    words = [b"a", b"b"] * 40 + [b"c"] * 50
    hashes = np.array([{b"a": 11, b"b": 12, b"c": 13}[w] for w in words], dtype=np.uint64)
    whole = periodic_runs.find_runs([words], hashes)[0].tolist()
    monkeypatch.setattr(periodic_runs, "CANDIDATES_AT_ONCE", 3)
    assert periodic_runs.find_runs([words], hashes)[0].tolist() == whole == [[0, 80, 2], [80, 130, 1]]


def test_no_documents(make):
    assert periodic_runs.run_facts(make([], "doc_id long, text string")).count() == 0
