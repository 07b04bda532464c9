import hashlib
import random

import numpy as np

from marquee.llm import repeats


def test_suffix_order():
    rng = random.Random(1)
    for alphabet, n in ((2, 300), (4, 500), (255, 400), (1, 90)):
        data = bytes(rng.randrange(alphabet) for _ in range(n))
        order = repeats.suffix_order(np.frombuffer(data, np.uint8))
        assert sorted(order.tolist()) == list(range(n))
        cut = [(data[i:i + 50] + bytes(50))[:50] for i in order.tolist()]
        assert cut == sorted(cut)
        wanted = np.array(sorted(rng.sample(range(n), n // 5)))
        some = [i for i in repeats.suffix_order(np.frombuffer(data, np.uint8), wanted).tolist() if i in set(wanted.tolist())]
        assert sorted(some) == wanted.tolist()
        cut = [(data[i:i + 50] + bytes(50))[:50] for i in some]
        assert cut == sorted(cut)


def brute(docs):
    first = {}
    for i, text in docs:
        data = (text or "").encode()
        for p in range(len(data) - 49):
            w = data[p:p + 50]
            first[w] = min(first.get(w, 10**9), i if i is not None else 10**9)
    out = []
    for i, text in docs:
        data = (text or "").encode()
        gone = [False] * len(data)
        for p in range(len(data) - 49):
            if first[data[p:p + 50]] < (i if i is not None else 10**9):
                gone[p:p + 50] = [True] * 50
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.append((i or 0, len(data), sum(gone), sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone)),
                    hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def test_removal_matches_brute_force(make, monkeypatch):
    """Made-up texts that share passages of many lengths, some repeated inside one text."""
    rng = random.Random(4)
    word = lambda: rng.choice(["ab", "é", "xyz ", "日", "q", "\n", "a", "aa"])
    passages = ["".join(word() for _ in range(rng.randrange(10, 90))) for _ in range(8)] + ["a" * 130]
    docs = [(None, passages[0]), (3, None), (4, ""), (5, "x" * 49), (6, "x" * 50), (7, "x" * 51)]
    for i in range(10, 120):
        docs.append((i, "".join(rng.choice(passages) if rng.random() < 0.4 else word() for _ in range(rng.randrange(12)))))
    docs += [(50, docs[40][1]), (1, docs[30][1])]
    rng.shuffle(docs)
    got = repeats.remove_repeats(make(docs, "doc_id long, text string").repartition(3)).collect()
    assert sorted((r["doc_id"] or 0, r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in got) == brute(docs)


def test_empty_table(make):
    assert repeats.remove_repeats(make([], "doc_id long, text string")).count() == 0
