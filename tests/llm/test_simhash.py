import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from marquee.llm import simhash
from marquee.llm.components import connected_components


def brute_print(text, width=4):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(ids, prints, bits):
    root = list(range(len(ids)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= bits:
                root[max(find(i), find(j))] = min(find(i), find(j))
    best = {}
    for i, d in enumerate(ids):
        best[find(i)] = min(best.get(find(i), d), d)
    return [best[find(i)] for i in range(len(ids))]


def made_up_texts():
    rng = random.Random(3)
    words = ["Alpha", "beta", "gamma", "déjà", "vu", "omega", "x", "日本語", "Zeta"]
    texts = [None, "", "  \t", "one", "two words", "É è E"]
    for _ in range(25):
        base = [rng.choice(words) + str(rng.randrange(50)) for _ in range(rng.randrange(3, 400))]
        texts.append(" ".join(base))
        for _ in range(3):
            base = list(base)
            base[rng.randrange(len(base))] = "edit"
            texts.append("\n".join(base))
    return texts + texts[10:14]


def test_groups_match_brute_force(make):
    texts = made_up_texts()
    ids = list(range(100, 100 + len(texts)))
    random.Random(1).shuffle(ids)
    got = {r["doc_id"]: r for r in simhash.near_duplicate_groups(
        make(list(zip(ids, texts)), "doc_id long, text string")).collect()}
    prints = [brute_print(t) for t in texts]
    assert [got[i]["fingerprint"] & (1 << 64) - 1 for i in ids] == prints
    assert [got[i]["component_id"] for i in ids] == brute_groups(ids, prints, 4)


def test_one_document_of_each_group_stays(make):
    rows = [(3, "same text here now", 1.0), (1, "same text here now", 2.0), (1, "same text here now", 2.0),
            (None, "same text here now", 3.0), (None, None, 4.0), (7, "a different one altogether", None)]
    kept = simhash.keep_one_per_group(make(rows, "doc_id long, text string, root double")).collect()
    assert sorted((r["doc_id"] or 0, r["root"] or 0) for r in kept) == [(0, 4.0), (1, 2.0), (7, 0)]


def test_empty_table(make):
    assert simhash.near_duplicate_groups(make([], "doc_id long, text string")).count() == 0


def test_every_pair_within_distance_shares_an_index_key():
    rng = random.Random(5)
    masks = simhash.wildcard_masks(4)
    for _ in range(2000):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), rng.randrange(5)):
            b ^= 1 << bit
        assert any(a & m == b & m for m in masks)


def test_components_of_paths_stars_and_loops(make):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (200, 300), (300, 200), (None, 4)]
    got = {r["node"]: r["root"] for r in connected_components(make(links, "u long, v long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(30)}, 200: 200, 300: 200}


def test_dense_group_keeps_few_links(spark):
    prints = spark.range(1 << 12).select(F.col("id").alias("fingerprint"))
    links = simhash.fingerprint_links(prints)
    assert connected_components(links).where("root = 0").count() == 1 << 12


def test_crowded_keys_lose_no_link():
    """A key with more fingerprints than are compared in all pairs, among keys with few."""
    rng = random.Random(5)
    crowd = [rng.getrandbits(40) << 20 for _ in range(500)]
    crowd += [p ^ sum(1 << b for b in rng.sample(range(20, 60), rng.randint(1, 5))) for p in crowd[:250]]
    prints = [7, 6] + list(dict.fromkeys(crowd)) + [7, 255 << 40]
    keys = [1, 1] + [2] * (len(prints) - 4) + [3, 3]
    a, b = simhash._links_within(np.array(keys), np.array(prints, dtype=np.uint64), 4)
    root = {}

    def find(x):
        while root.get(x, x) != x:
            x = root[x]
        return x
    for x, y in zip(a.tolist(), b.tolist()):
        assert find(x) != find(y)
        root[find(x)] = find(y)
    inside = prints[2:-2]
    groups = brute_groups(list(range(len(inside))), inside, 4)
    assert len(inside) > simhash.CROWD and len(set(groups)) < len(inside)
    assert all((find(x) == find(y)) == (groups[i] == groups[j]) for i, x in enumerate(inside) for j, y in enumerate(inside[:i]))
    assert find(7) == find(6) and find(255 << 40) == 255 << 40
