import random
from collections import Counter

from pyspark.sql import functions as F

from marquee.llm import fingerprints as fp


def test_agreement_estimates_generalised_jaccard(make):
    """Made-up weighted terms: the share of agreeing samples approaches sum(min) / sum(max)."""
    rng = random.Random(11)
    a = {t: rng.choice([1.0, 2.0, 5.0, 20.0]) for t in range(60)}
    b = {t: w * rng.choice([1, 1, 1, 3]) for t, w in a.items() if t % 5} | {100 + t: 4.0 for t in range(8)}
    samples, groups = 32, 40
    rows = [(g, side, t + 1000 * g, w) for g in range(groups) for side, doc in ((0, a), (1, b)) for t, w in doc.items()]
    prints = fp.sample_terms(make(rows, "pair int, side int, term long, weight double").withColumn("term", F.xxhash64("term")),
                             ["pair", "side"], samples).groupBy("pair").pivot("side", [0, 1]).agg(F.first("fingerprint"))
    got = prints.agg(F.avg(fp.likeness("0", "1", samples))).first()[0]
    terms = a.keys() | b.keys()
    exact = sum(min(a.get(t, 0), b.get(t, 0)) for t in terms) / sum(max(a.get(t, 0), b.get(t, 0)) for t in terms)
    assert abs(got - exact) < 0.05


def test_shingles(make):
    rows = [(1, " A b\tc d e  F\n"), (2, "one two"), (3, None), (4, ""), (5, "é é É é é é é"), (6, "a b c d e " * 3)]
    got = {r["k"]: r["w"] for r in fp.shingles(make(rows, "k int, text string"), "text", ["k"]).groupBy("k").agg(
        F.sort_array(F.collect_list("weight")).alias("w")).collect()}
    assert got == {1: [1, 1], 2: [1], 3: [1], 4: [1], 5: [3], 6: [2, 2, 2, 2, 3]}


def test_single_pairs_of_texts_that_repeat_passages(make):
    """Made-up texts: at the default setting each pair's likeness lies near its exact likeness over counted shingles."""
    def counts(text):
        words = text.split()
        return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))

    rng, rows, exact = random.Random(5), [], []
    for pair in range(60):
        chorus, verse, other = (" ".join(str(rng.randrange(1000)) for _ in range(n)) for n in (20, 120, 60))
        a = f"{verse} {chorus} " * rng.choice([1, 1, 3]) + f"{chorus} " * rng.choice([0, 10])
        b = f"{verse} " + f"{chorus} " * rng.choice([0, 1, 10]) + other * rng.choice([0, 0, 1])
        rows += [(pair, 0, a), (pair, 1, b)]
        x, y = counts(a), counts(b)
        exact.append((x & y).total() / (x | y).total())
    prints = fp.fingerprints(make(rows, "pair int, side int, text string"), ["pair", "side"])
    got = {r["pair"]: r["near"] for r in prints.groupBy("pair").pivot("side", [0, 1]).agg(F.first("fingerprint"))
           .select("pair", fp.likeness("0", "1").alias("near")).collect()}
    errors = [got[i] - e for i, e in enumerate(exact)]
    assert max(map(abs, errors)) < 0.22 and abs(sum(errors)) / len(errors) < 0.03
    assert max(exact) - min(exact) > 0.6


def test_equal_texts_share_fingerprints(make):
    rows = [(1, "the same five words here", 9), (2, "the same  five words here", 9), (3, None, 9), (4, "", 9), (5, "other text", 9)]
    got = {r["k"]: r["fingerprint"] for r in fp.fingerprints(make(rows, "k int, text string, term int"), ["k"]).collect()}
    assert len(got) == 5 and got[1] == got[2] and got[3] == got[4] and len({*got.values()}) == 3
    assert fp.fingerprints(make([], "k int, text string"), ["k"]).count() == 0
