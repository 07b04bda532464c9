"""Remove passages that already stand in an earlier document, exactly and to the byte.

Windows of ``WINDOW`` bytes meet in the bucket of their key, the smallest hash inside them, which equal windows
share.  Slices of the corpus first compare keys alone; only strings whose key several documents hold move on.  Each
bucket builds a suffix array in two stages: suffixes smaller than their successors are sorted directly, the
others follow from them by scans over first-byte buckets.  Neighbours with a common prefix of a whole window
are equal, and the smallest document among them says where the window first occurs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import spans
from marquee.plans.output import fresh_output_path
from marquee.session import shuffle_partitions

WINDOW = 50
SEED = 24
# Text whose windows share one bucket; suffix arrays take many times the memory of what they sort.
BUCKET_BYTES = 4 << 20
_NO_ID = np.iinfo(np.int64).max


def _pack(values: np.ndarray) -> bytes:
    return zstandard.compress(values.astype(np.int64).tobytes())


def _unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.int64)


def _lanes(data: np.ndarray) -> np.ndarray:
    return np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))


def suffix_order(data: np.ndarray, wanted: np.ndarray | None = None, depth: int = WINDOW) -> np.ndarray:
    """Suffixes of a byte array in order of at least their first ``depth`` bytes.

    If only the suffixes at the ascending places ``wanted`` matter, those from which none of them follows are left out.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    # A suffix is smaller than its successor if the next different byte is larger; the last suffix is not.
    change = np.flatnonzero(np.append(data[1:] != data[:-1], True))
    ends = change[np.searchsorted(change, np.arange(n))]
    rising = (ends < n - 1) & (data[ends] < data[np.minimum(ends + 1, n - 1)])
    direct = np.flatnonzero(rising)
    # A suffix follows from its successor, and so from all up to the next one that is sorted directly.
    wanted = np.arange(n) if wanted is None else wanted
    needed = spans.covered(n, wanted, np.append(direct, n - 1)[np.searchsorted(direct, wanted)] + 1)
    direct = direct[needed[direct]]
    padded = np.concatenate([data, np.zeros(depth + 16, np.uint8)])
    wide = np.ndarray((len(padded) - 7,), dtype=">u8", buffer=padded, strides=(1,))
    direct = direct[np.lexsort([wide[direct + at].astype(np.uint64) for at in range(-(-depth // 8) * 8 - 8, -1, -8)])]
    cuts = np.searchsorted(data[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[data[-1]].append(np.array([n - 1]))
    order = []
    for byte in range(256):
        # Suffixes that follow from smaller buckets, then those whose successor lies in this very bucket.
        found = np.concatenate([np.zeros(0, np.int64), *waiting[byte]])
        parts = [found]
        while len(found):
            found = found[found > 0] - 1
            found = found[(data[found] == byte) & needed[found]]
            parts.append(found)
        bucket = np.concatenate([*parts, direct[cuts[byte]:cuts[byte + 1]]])
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[(data[before] > byte) & needed[before]]
        before = before[np.argsort(data[before], kind="stable")]
        for part in np.split(before, np.flatnonzero(np.diff(data[before])) + 1):
            if len(part):
                waiting[data[part[0]]].append(part)
    return np.concatenate(order)


def first_documents(data: np.ndarray, windows: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """For each window (start offset, document): the smallest document that holds an equal window."""
    if not len(windows):
        return documents
    place = np.full(len(data), -1)
    place[windows] = np.arange(len(windows))
    order = place[suffix_order(data, windows)]
    order = order[order >= 0]
    at, lanes = windows[order], _lanes(np.append(data, np.zeros(8, np.uint8)))
    new = np.zeros(len(at), dtype=bool)
    new[0] = True
    for shift in [*range(0, WINDOW - 8, 8), WINDOW - 8]:
        lane = lanes[at + shift]
        new[1:] |= lane[1:] != lane[:-1]
    groups = np.flatnonzero(new)
    least = np.minimum.reduceat(documents[order], groups)
    out = np.empty(len(windows), np.int64)
    out[order] = np.repeat(least, np.diff(np.append(groups, len(order))))
    return out


def _runs(texts: spans.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Consecutive windows with the same smallest inner hash: first and last start, text, and that hash."""
    size = int(texts.offsets[-1])
    lanes = _lanes(np.concatenate([texts.data[:size], np.zeros(WINDOW + 8, np.uint8)]))
    hashes = spans.scramble(lanes[:size] ^ spans.scramble(lanes[8:size + 8] ^ spans.scramble(lanes[16:size + 16])))
    width, least = 1, hashes
    inner = WINDOW - SEED + 1
    while 2 * width <= inner:
        least, width = np.minimum(least[:-width], least[width:]) if len(least) > width else least[:0], 2 * width
    least = np.minimum(least[:len(least) - (inner - width)], least[inner - width:]) if len(least) > inner - width else least[:0]
    rows = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))[:len(least)]
    inside = np.flatnonzero(np.arange(len(least)) + WINDOW <= texts.offsets[1:][rows])
    if not len(inside):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    new = np.ones(len(inside), dtype=bool)
    new[1:] = (np.diff(inside) > 1) | (rows[inside[1:]] != rows[inside[:-1]]) | (least[inside[1:]] != least[inside[:-1]])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(inside)) - 1
    return inside[first], inside[last], rows[inside[first]], spans.scramble(least[inside[first]])


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each of the given ranges, one after another."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))


def _bucket_cuts(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket starts and ends among ascending keys."""
    bucket = ((keys >> np.uint64(32)).astype(np.int64) * buckets) >> 32
    return np.searchsorted(bucket, np.arange(buckets + 1))


def _shared_keys(keys: np.ndarray, buckets: int, marks: pa.Table) -> np.ndarray:
    """For each of a slice's distinct keys: whether the marks (one bit string per bucket) say that others hold it."""
    shared, cuts = np.zeros(len(keys), dtype=bool), _bucket_cuts(keys, buckets)
    for bucket, bits in zip(marks.column("bucket").to_pylist(), marks.column("shared").to_pylist()):
        a, b = cuts[bucket], cuts[bucket + 1]
        shared[a:b] = np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a)
    return shared


def _distinct_strings(texts: spans.Texts, first: np.ndarray, last: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An example run of each distinct string, in order of keys, and the place of every run's string in that list."""
    hashes = spans.hash_spans(texts.data, first, last + WINDOW)
    order = np.lexsort([hashes, key])
    new = np.ones(len(order), dtype=bool)
    new[1:] = hashes[order[1:]] != hashes[order[:-1]]
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(new) - 1
    return order[new], which


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in spans.text_slices(batch.column("body")):
            ids, size = batch.column("id").slice(texts.first, len(texts)), int(texts.offsets[-1])
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), pa.concat_arrays([ids])),
                 pa.array([_pack(np.diff(texts.offsets))], pa.binary()), pa.array([size], pa.int64()),
                 pa.array([zstandard.compress(texts.data[:size].tobytes())], pa.binary())],
                names=["ids", "lengths", "size", "body"])


def _slice(row: dict) -> tuple[spans.Texts, np.ndarray]:
    data = np.frombuffer(zstandard.decompress(row["body"]) + bytes(8), np.uint8)
    offsets = np.append(0, np.cumsum(_unpack(row["lengths"])))
    return spans.Texts(0, data, offsets), np.array([_NO_ID if i is None else i for i in row["ids"]], dtype=np.int64)


def _keys(buckets: int):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Distinct keys of each slice, by bucket."""
        for batch in batches:
            for row in (r for i in range(len(batch)) for r in batch.slice(i, 1).to_pylist()):
                found = np.unique(_runs(_slice(row)[0])[3])
                cuts = _bucket_cuts(found, buckets)
                held = np.flatnonzero(np.diff(cuts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(held), row["slice"], np.int64)), pa.array(held.astype(np.int32)),
                     pa.array([found[cuts[b]:cuts[b + 1]].tobytes() for b in held], pa.binary())], names=["slice", "bucket", "keys"])

    return keys


def _mark(table: pa.Table) -> pa.Table:
    """For each slice, which of its keys in this bucket another slice holds too."""
    keys = [np.frombuffer(x.as_py(), np.uint64) for x in table.column("keys")]
    _, which, counts = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
    parts = np.split(counts[which] > 1, np.cumsum([len(k) for k in keys])[:-1])
    return pa.table({"slice": table.column("slice"), "bucket": table.column("bucket"),
                     "shared": pa.array([np.packbits(x).tobytes() for x in parts], pa.binary())})


def _strings(buckets: int):
    names = ("slice", "bucket", "shared", "strings", "sizes", "documents")
    kinds = (pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.binary())

    def strings(left: pa.Table, right: pa.Table) -> pa.Table:
        """Distinct strings of a slice whose key occurs in several documents, with their smallest document, by bucket."""
        out = []
        for row in left.to_pylist():
            texts, ids = _slice(row)
            first, last, rows, key = _runs(texts)
            keys, of = np.unique(key, return_inverse=True)
            shared = _shared_keys(keys, buckets, right)
            low, high = np.full(len(keys), len(texts)), np.full(len(keys), -1)
            np.minimum.at(low, of, rows)
            np.maximum.at(high, of, rows)
            shared |= low != high
            mine = shared[of]
            first, last, rows, key = first[mine], last[mine], rows[mine], key[mine]
            example, which = _distinct_strings(texts, first, last, key)
            least = np.full(len(example), _NO_ID)
            np.minimum.at(least, which, ids[rows])
            marks, cuts = _bucket_cuts(keys, buckets), _bucket_cuts(key[example], buckets)
            for b in np.flatnonzero(np.diff(cuts)).tolist():
                some = example[cuts[b]:cuts[b + 1]]
                sizes = last[some] + WINDOW - first[some]
                data = texts.data[_spread(first[some], sizes)].tobytes()
                out.append((row["slice"], b, np.packbits(shared[marks[b]:marks[b + 1]]).tobytes(),
                            zstandard.compress(data), _pack(sizes), _pack(least[cuts[b]:cuts[b + 1]])))
        return pa.table({n: pa.array([r[k] for r in out], t) for k, (n, t) in enumerate(zip(names, kinds))})

    return strings


def _compare(table: pa.Table) -> pa.Table:
    """First document of every window of one bucket."""
    sizes = [_unpack(x.as_py()) for x in table.column("sizes")]
    documents = np.concatenate([_unpack(x.as_py()) for x in table.column("documents")])
    data = np.frombuffer(b"".join(zstandard.decompress(x.as_py()) for x in table.column("strings")), dtype=np.uint8)
    every = np.concatenate(sizes)
    counts = every - WINDOW + 1
    first = first_documents(data, _spread(np.cumsum(every) - every, counts), np.repeat(documents, counts))
    ends = np.cumsum([int((s - WINDOW + 1).sum()) for s in sizes])
    # Neighbouring windows mostly share their first document, so steps between them pack best.
    packed = [_pack(np.diff(x, prepend=0)) for x in np.split(first, ends[:-1])]
    return table.select(["slice", "bucket", "shared"]).append_column("first", pa.array(packed, pa.binary()))


def _cut(buckets: int):
    names = ("id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept")
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        """Documents of a slice without the windows that an earlier document holds."""
        out = []
        for row in left.to_pylist():
            texts, ids = _slice(row)
            first, last, rows, key = _runs(texts)
            keys, of = np.unique(key, return_inverse=True)
            mine = _shared_keys(keys, buckets, right)[of]
            first, last, rows, key = first[mine], last[mine], rows[mine], key[mine]
            example, which = _distinct_strings(texts, first, last, key)
            found = [np.cumsum(_unpack(x.as_py())) for x in right.sort_by("bucket").column("first")]
            found = np.concatenate([np.zeros(0, np.int64), *found])
            counts = last[example] - first[example] + 1
            base, sizes = (np.cumsum(counts) - counts)[which], last - first + 1
            earlier = found[_spread(base, sizes)] < np.repeat(ids[rows], sizes)
            starts = _spread(first, sizes)[earlier]
            gone = spans.covered(int(texts.offsets[-1]), starts, starts + WINDOW)
            for i, (a, b) in enumerate(zip(texts.offsets.tolist(), texts.offsets[1:].tolist())):
                lost = gone[a:b]
                kept = texts.data[a:b][~lost].tobytes()
                out.append((row["ids"][i], b - a, int(lost.sum()), int(lost[:1].sum() + (lost[1:] & ~lost[:-1]).sum()),
                            hashlib.sha256(kept).hexdigest(), kept))
        return pa.table({n: pa.array([r[k] for r in out], t) for k, (n, t) in enumerate(zip(names, kinds))})

    return cut


def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte inside a ``WINDOW``-byte string that also starts in a document with a smaller id.

    Returns ``id_column``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed stretches), ``kept_sha256`` and ``kept``
    (the remaining bytes, which may cut a character).  Ids are integers; documents without one count as the last
    and lose what any other holds; documents with equal ids keep what only they share.  Null texts are empty.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("body"))
    stored = fresh_output_path(spark, "text_slices")
    (rows.mapInArrow(_slices, "ids array<bigint>, lengths binary, size bigint, body binary")
     .withColumn("slice", F.monotonically_increasing_id()).write.option("compression", "none").parquet(stored))
    slices = spark.read.parquet(stored)
    size = slices.agg(F.sum("size")).first()[0] or 0
    buckets = max(shuffle_partitions(spark), size // BUCKET_BYTES)
    by_slice = slices.groupBy("slice")
    # Windows can only be equal if their keys are, so strings whose key no other document holds stay where they are.
    marks = (slices.mapInArrow(_keys(buckets), "slice bigint, bucket int, keys binary")
             .groupBy("bucket").applyInArrow(_mark, "slice bigint, bucket int, shared binary"))
    strings = by_slice.cogroup(marks.groupBy("slice")).applyInArrow(
        _strings(buckets), "slice bigint, bucket int, shared binary, strings binary, sizes binary, documents binary")
    first = strings.groupBy("bucket").applyInArrow(_compare, "slice bigint, bucket int, shared binary, first binary")
    return (by_slice.cogroup(first.groupBy("slice")).applyInArrow(
        _cut(buckets), "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")
        .withColumnRenamed("id", id_column))


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses to earlier ones, and a digest of what it keeps."""
    return remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("kept")
