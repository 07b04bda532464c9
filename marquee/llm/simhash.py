"""Near-duplicate groups by SimHash fingerprints within a small bit distance.

Fingerprints are cut into so few segments that two within the distance differ by at most one bit in
some segment.  Each fingerprint is indexed under every variant of every segment in which one bit is a
wildcard, so such pairs meet in an equality join and are then verified on all bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import spans
from marquee.llm.components import connected_components, join_facts, local_roots
from marquee.session import ensure_checkpoint_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
# Links held at once while one task compares the fingerprints of its index entries.
LINKS_AT_ONCE = 1 << 20
# Index keys with more fingerprints are not compared in all pairs, but by pieces of their remaining bits.
CROWD = 256


def _fingerprints(texts: spans.Texts, shingle_words: int) -> np.ndarray:
    texts = texts.lowered()
    data, words = texts.data, spans.find_words(texts, spans.NOT_SPACE)
    # All words of the slice joined by single spaces, so that a shingle is one stretch of bytes.
    size = words.ends - words.starts + 1
    to = np.cumsum(size)
    joined = np.full(int(to[-1]) if len(to) else 0, 0x20, dtype=np.uint8)
    inside = spans.covered(len(data), words.starts, words.ends)
    place = np.ones(len(joined), dtype=bool)
    place[to - 1] = False
    joined[place] = data[inside]
    flat, starts, ends = joined.tobytes(), (to - size).tolist(), (to - 1).tolist()
    counts = np.bincount(words.rows, minlength=len(texts))
    out, at, digest = np.zeros(len(texts), dtype=np.uint64), 0, xxhash.xxh64_intdigest
    for row, n in enumerate(counts.tolist()):
        if not n:
            continue
        width = min(n, shingle_words)
        hashes = np.array([digest(flat[s:e], HASH_SEED) for s, e in
                           zip(starts[at:at + n - width + 1], ends[at + width - 1:at + n])], dtype=">u8")
        set_bits = np.zeros(64, dtype=np.int64)
        for lo in range(0, len(hashes), 1 << 16):
            part = hashes[lo:lo + (1 << 16)]
            set_bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        out[row] = int.from_bytes(np.packbits(2 * set_bits > len(hashes)).tobytes(), "big")
        at += n
    return out


def simhash(documents: DataFrame, id_column: str = "doc_id", text: str = "text",
            shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """64-bit SimHash of each text: ``id_column`` and ``fingerprint`` (its bits as a signed long).

    Words are separated by ASCII white space, A-Z lower-cased; every occurrence of a shingle counts.
    A text of fewer words is one shingle; null and empty texts get fingerprint 0.
    """
    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_fingerprints(t, shingle_words) for t in spans.text_slices(batch.column("body"))]
            values = np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(values)], names=["id", "fingerprint"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text).alias("body"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, fingerprint bigint"
    return rows.mapInArrow(fingerprint, schema).withColumnRenamed("id", id_column)


def wildcard_masks(max_bits: int, width: int = 64) -> list[int]:
    """Masks that keep one segment without one of its bits; one of them hides all differences within its segment."""
    segments = max_bits // 2 + 1
    edges = [width * i // segments for i in range(segments + 1)]
    return [(((1 << hi) - (1 << lo)) & ~(1 << bit)) for lo, hi in zip(edges, edges[1:]) for bit in range(lo, hi)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


class _Links:
    """Links between numbered prints; beyond ``LINKS_AT_ONCE`` only one to the root of its group stays for each print."""

    def __init__(self, n: int):
        self.n, self.held, self.left, self.right = n, 0, [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        self.left.append(left)
        self.right.append(right)
        self.held += len(left)
        if self.held > LINKS_AT_ONCE:
            moved, root = self.roots()
            self.left, self.right, self.held = [moved], [root], 0

    def roots(self) -> tuple[np.ndarray, np.ndarray]:
        root = local_roots(self.n, np.concatenate(self.left), np.concatenate(self.right))
        moved = np.flatnonzero(root != np.arange(self.n))
        return moved, root[moved]


def _compare(keys: np.ndarray, prints: np.ndarray, places: np.ndarray, max_bits: int, links: _Links) -> None:
    """Link all prints of equal key (sorted) that are within ``max_bits``; ``places`` are their numbers in ``links``."""
    at, lag = np.arange(len(keys)), 0
    while len(at):
        lag += 1
        at = at[at < len(keys) - lag]
        at = at[keys[at] == keys[at + lag]]
        near = at[np.bitwise_count(prints[at] ^ prints[at + lag]) <= max_bits]
        links.add(places[near], places[near + lag])


def _pieces(bits: int, count: int) -> list[int]:
    """The set bits of ``bits`` dealt into ``count`` masks."""
    places = [i for i in range(64) if bits >> i & 1]
    edges = [len(places) * i // count for i in range(count + 1)]
    return [sum(1 << p for p in places[lo:hi]) for lo, hi in zip(edges, edges[1:])]


def _links_within(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of equal key within ``max_bits``: (print, smaller-index root) pairs."""
    links = _Links(len(keys))
    starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    sizes = np.diff(starts, append=len(keys))
    few = np.flatnonzero(np.repeat(sizes <= CROWD, sizes))
    _compare(keys[few], prints[few], few, max_bits, links)
    for lo, size in zip(starts[sizes > CROWD].tolist(), sizes[sizes > CROWD].tolist()):
        crowd = prints[lo:lo + size]
        # Bits in which the crowd differs are cut once more: two prints within the distance agree on one of the pieces.
        for mask in _pieces(int(np.bitwise_or.reduce(crowd) ^ np.bitwise_and.reduce(crowd)), max_bits + 1):
            piece = crowd & np.uint64(mask)
            order = np.argsort(piece, kind="stable")
            _compare(piece[order], crowd[order], lo + order, max_bits, links)
    moved, root = links.roots()
    return prints[moved], prints[root]


def _verify(max_bits: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def links(k, p):
            a, b = _links_within(k, p, max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

        for batch in batches:
            keys = np.concatenate([keys, batch.column("key").to_numpy()])
            prints = np.concatenate([prints, batch.column("fingerprint").to_numpy().view(np.uint64)])
            # The last key may go on in the next batch.
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if whole:
                yield links(keys[:whole], prints[:whole])
                keys, prints = keys[whole:], prints[whole:]
        if len(keys):
            yield links(keys, prints)

    return verify


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) that connect distinct fingerprints within ``max_bits`` of each other.

    ``prints`` has one row per distinct ``fingerprint``.  Entries that share an index key are compared
    in one task, which keeps only links that join groups not yet connected: a dense group of n prints
    gives under n links per key instead of all its pairs, and connects exactly the same prints.
    """
    masks = F.array(*[F.lit(_signed(m)) for m in wildcard_masks(max_bits)])
    index = (prints.select("fingerprint", F.posexplode(masks).alias("variant", "mask"))
             .select(F.xxhash64("variant", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("key"), "fingerprint"))
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (index.repartition(parts, "key").sortWithinPartitions("key")
            .mapInArrow(_verify(max_bits), "a bigint, b bigint").distinct())


def _grouped(documents: DataFrame, id_column: str, text: str, shingle_words: int, max_bits: int) -> DataFrame:
    """``id``, ``row_hash`` (of id and text), ``fingerprint`` and ``component_id`` of every row."""
    ensure_checkpoint_dir(documents.sparkSession)
    row_hash = F.struct(F.xxhash64(id_column, text), F.xxhash64(text, F.lit(1), id_column))
    rows = documents.select(F.struct(F.col(id_column).alias("id"), row_hash.alias("hash")).alias("row"), text)
    marked = (simhash(rows, "row", text, shingle_words)
              .select("row.id", F.col("row.hash").alias("row_hash"), "fingerprint").checkpoint())
    prints = marked.groupBy("fingerprint").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).checkpoint()
    nodes = connected_components(fingerprint_links(prints, max_bits))
    rooted = (prints.join(nodes, prints.fingerprint == nodes.node, "left")
              .select("fingerprint", "first", "n", F.coalesce("root", "fingerprint").alias("root")).checkpoint())
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"), F.count(F.lit(1)).alias("prints"))
    facts = join_facts(rooted, named.checkpoint(), "root", "prints").select("fingerprint", "root", "component_id", "n")
    return join_facts(marked, facts.checkpoint(), "fingerprint", "n")


def near_duplicate_groups(documents: DataFrame, id_column: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of at most ``max_bits`` differing bits.

    Returns one row per input row: ``id_column``, ``fingerprint`` (long) and ``component_id``, the smallest
    id of its group.  Equal fingerprints always group, so empty and null texts form one group.
    Rows without an id are grouped but never name a group; a group of only such rows has a null name.
    """
    return _grouped(documents, id_column, text, shingle_words, max_bits).select(
        F.col("id").alias(id_column), "fingerprint", "component_id")


def keep_one_per_group(documents: DataFrame, id_column: str = "doc_id", text: str = "text",
                       shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``documents`` (all columns) reduced to one row of each near-duplicate group: that with the smallest id.

    Rows without an id stay only where no row of their group has one.  Of exact repeats of the row one stays.
    """
    groups = _grouped(documents, id_column, text, shingle_words, max_bits)
    first = groups.groupBy("root").agg(F.min(F.struct(F.isnull("id"), "id", "row_hash")).alias("first"))
    copies = (groups.groupBy("row_hash").agg(F.count(F.lit(1)).alias("copies"))
              .join(first.select("first.row_hash"), "row_hash"))
    row_hash = F.struct(F.xxhash64(id_column, text), F.xxhash64(text, F.lit(1), id_column))
    source = documents.select(F.struct("*").alias("row"), row_hash.alias("row_hash"))
    kept = source.join(copies, "row_hash").checkpoint()
    once = kept.where("copies = 1").select("row.*")
    return once.unionByName(kept.where("copies > 1").dropDuplicates(["row_hash"]).select("row.*"))


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
