"""Find and remove passages of benchmark items in training documents.

The word windows of all benchmark items form a hash set that every task holds; each task scans
the word windows of its documents against it and verifies hits word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import spans
from marquee.session import ensure_checkpoint_dir

WINDOW_WORDS = 13
# A document is contaminated when at least one word in twenty lies in a benchmark window.
WORDS_PER_HIT = 20
# Benchmark text (bytes) whose windows one broadcast holds; a larger benchmark takes several passes.
PASS_BYTES = 16 << 20

_MARKS = [("n_words", "bigint"), ("n_hit", "bigint"), ("hit_words", "binary"), ("hit_items", "array<string>")]


class WindowSet(NamedTuple):
    """Benchmark windows of one length: sorted hashes, and the words and item ids behind each hash."""

    length: int
    hashes: np.ndarray
    seen: np.ndarray
    texts: dict[int, dict[bytes, set[str | None]]]


def _item_words(text: str | None) -> list[bytes]:
    part = next(spans.text_slices(pa.array([text], pa.large_string()))).lowered()
    words = spans.find_words(part, spans.LETTERS_DIGITS)
    return [part.data[s:e].tobytes() for s, e in zip(words.starts, words.ends)]


def _short(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(44)).astype(np.int64)


def window_sets(items: list[tuple[object, str | None]], words_per_window: int = WINDOW_WORDS) -> list[WindowSet]:
    """Windows of (item id, text) pairs, by length: an item shorter than a window is one window of its own length."""
    by_length: dict[int, dict[int, dict[bytes, set]]] = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
    for item_id, text in items:
        words = _item_words(text)
        if not words:
            continue
        length = min(len(words), words_per_window)
        joined = b" ".join(words)
        data = np.frombuffer(joined + bytes(8), dtype=np.uint8)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        starts = ends - [len(w) for w in words]
        for i, h in enumerate(spans.hash_windows(spans.hash_spans(data, starts, ends), length)):
            name = None if item_id is None else str(item_id)
            by_length[length][int(h)][b" ".join(words[i:i + length])].add(name)
    sets = []
    for length, texts in sorted(by_length.items()):
        hashes = np.array(sorted(texts), dtype=np.uint64)
        seen = np.zeros(1 << 20, dtype=bool)
        seen[_short(hashes)] = True
        sets.append(WindowSet(length, hashes, seen, {h: dict(t) for h, t in texts.items()}))
    return sets


def _mark_slice(texts: spans.Texts, sets: list[WindowSet]) -> tuple[np.ndarray, np.ndarray, spans.Words, dict]:
    """Words per text, whether each word is hit, the word spans, and the item ids found per text."""
    texts = texts.lowered()
    data, words = texts.data, spans.find_words(texts, spans.LETTERS_DIGITS)
    hashes = spans.hash_spans(data, words.starts, words.ends)
    found: dict[int, set] = defaultdict(set)
    first, last = [], []
    for windows in sets:
        rolled = spans.hash_windows(hashes, windows.length)
        for i in np.flatnonzero(windows.seen[_short(rolled)]):
            row = words.rows[i]
            texts_there = windows.texts.get(int(rolled[i]))
            if texts_there is None or words.rows[i + windows.length - 1] != row:
                continue
            span = range(i, i + windows.length)
            ids = texts_there.get(b" ".join(data[words.starts[k]:words.ends[k]].tobytes() for k in span))
            if ids:
                found[int(row)] |= ids
                first.append(i)
                last.append(i + windows.length)
    hit = spans.covered(len(words.rows), np.array(first, np.int64), np.array(last, np.int64))
    return np.bincount(words.rows, minlength=len(texts)), hit, words, found


def _marker(text: str, sets, kept: list[str]):
    """Function for mapInArrow that adds or extends the hit columns of each document."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            earlier = batch.column("hit_words").to_pylist() if "hit_words" in kept else [None] * len(batch)
            items = batch.column("hit_items").to_pylist() if "hit_items" in kept else [[]] * len(batch)
            n_words, n_hit, bits, ids = [], [], [], []
            for texts in spans.text_slices(batch.column(text)):
                counts, hit, _, found = _mark_slice(texts, sets.value)
                ends = np.cumsum(counts)
                some = set(np.flatnonzero(np.bincount(np.searchsorted(ends, np.flatnonzero(hit), side="right"),
                                                      minlength=len(texts))))
                for row in range(len(texts)):
                    old, at = earlier[texts.first + row], items[texts.first + row]
                    n_words.append(int(counts[row]))
                    if row not in some:
                        bits.append(old)
                        n_hit.append(0 if old is None else int(np.bitwise_count(np.frombuffer(old, np.uint8)).sum()))
                        ids.append(at)
                        continue
                    packed = np.packbits(hit[ends[row] - counts[row]:ends[row]])
                    if old is not None:
                        packed |= np.frombuffer(old, np.uint8)
                    bits.append(packed.tobytes())
                    n_hit.append(int(np.bitwise_count(packed).sum()))
                    ids.append(sorted({*at, *(x for x in found[row] if x is not None)}))
            columns = [batch.column(c) for c in batch.schema.names if c not in dict(_MARKS)]
            names = [c for c in batch.schema.names if c not in dict(_MARKS)]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(bits, pa.binary()),
                 pa.array(ids, pa.list_(pa.string()))], names=[*names, *dict(_MARKS)])

    return mark


def mark_contamination(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text",
                       item_id: str = "item_id", item_text: str = "text", words_per_window: int = WINDOW_WORDS,
                       pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Per document: its words, those inside benchmark windows, and the items found.

    Words are runs of ASCII letters (A-Z lower-cased), digits and non-ASCII characters.  Returns
    ``id_column``, ``text``, ``n_words``, ``n_hit``, ``hit_words`` (one bit per word, null without
    hits), ``hit_items`` (distinct item ids as sorted strings).  Null and empty texts have no words;
    an item without an id marks words but is not listed; repeated documents are marked alike; an
    empty benchmark marks nothing.  Other columns of ``documents`` are left out, whatever their names.

    The benchmark's windows are broadcast ``pass_bytes`` of text at a time, so the size that tasks
    hold is bounded however large the benchmark is.
    """
    spark = documents.sparkSession
    named = benchmark.select(F.col(item_id).alias("item"), F.col(item_text).alias("words"))
    total = named.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    passes = max(1, -(-total // pass_bytes))
    marked = documents.select(F.col(id_column).alias("id"), F.col(text).alias("body"))
    for i in range(passes):
        part = named.where(F.pmod(F.xxhash64("words"), F.lit(passes)) == i) if passes > 1 else named
        sets = spark.sparkContext.broadcast(window_sets([tuple(r) for r in part.collect()], words_per_window))
        schema = f"id {marked.schema['id'].dataType.simpleString()}, body string, " + ", ".join(f"{c} {t}" for c, t in _MARKS)
        marked = marked.mapInArrow(_marker("body", sets, marked.columns), schema)
        if i + 1 < passes:
            ensure_checkpoint_dir(spark)
            marked = marked.checkpoint()
    return marked.withColumnsRenamed({"id": id_column, "body": text})


def is_contaminated(n_words, n_hit):
    """Whether a document counts as contaminated: at least one word in twenty lies in a benchmark window."""
    return (n_hit > 0) & (n_hit * WORDS_PER_HIT >= n_words)


def _without(texts: spans.Texts, row: int, words: spans.Words, hit: np.ndarray) -> str:
    """Text ``row`` of the slice without its hit words and what stands between them."""
    at, to = np.searchsorted(words.rows, [row, row + 1])
    edges = np.diff(np.concatenate([[0], hit[at:to].astype(np.int8), [0]]))
    lo, out = int(texts.offsets[row]), []
    for a, b in zip(np.flatnonzero(edges == 1) + at, np.flatnonzero(edges == -1) + at - 1):
        out.append(texts.data[lo:words.starts[a]].tobytes())
        lo = int(words.ends[b])
    out.append(texts.data[lo:texts.offsets[row + 1]].tobytes())
    return b"".join(out).decode("utf-8")


def _filter(text: str, sets, words_per_hit: int, cut: bool):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in spans.text_slices(batch.column(text)):
                counts, hit, words, _ = _mark_slice(texts, sets.value)
                hits = np.bincount(words.rows[hit], minlength=len(texts))
                part = batch.slice(texts.first, len(texts))
                if cut:
                    bodies = part.column(text).to_pylist()
                    for row in np.flatnonzero(hits):
                        bodies[row] = _without(texts, row, words, hit)
                    index = part.schema.get_field_index(text)
                    yield part.set_column(index, part.schema.field(index), pa.array(bodies, part.schema.field(index).type))
                else:
                    yield part.filter(pa.array((hits == 0) | (hits * words_per_hit < counts)))

    return keep


def _cut_marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the words marked in ``hit_words`` out of ``body``."""
    for batch in batches:
        bodies = batch.column("body").to_pylist()
        for i, bits in enumerate(batch.column("hit_words").to_pylist()):
            if bits:
                texts = next(spans.text_slices(pa.array([bodies[i]])))
                words = spans.find_words(texts.lowered(), spans.LETTERS_DIGITS)
                hit = np.unpackbits(np.frombuffer(bits, np.uint8), count=len(words.rows)).astype(bool)
                bodies[i] = _without(texts, 0, words, hit)
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(bodies, pa.string())], names=["row", "body"])


def remove_contamination(documents: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                         item_text: str = "text", words_per_window: int = WINDOW_WORDS, action: str = "documents",
                         pass_bytes: int = PASS_BYTES) -> DataFrame:
    """``documents`` (all columns) without contaminated rows, or with hit passages cut out of their texts.

    ``action="documents"`` drops rows in which at least one word in twenty is hit, and leaves the
    others unchanged; ``action="spans"`` keeps every row and removes the hit passages.
    Null and empty texts stay.  A benchmark of more than ``pass_bytes`` of text is taken in several passes
    over the documents, with the same result.
    """
    if action not in ("documents", "spans"):
        raise ValueError(f"action must be 'documents' or 'spans', not {action!r}")
    spark = documents.sparkSession
    items = benchmark.select(F.col(item_id).alias("item"), F.col(item_text).alias("words"))
    total = items.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    if total <= pass_bytes:
        sets = spark.sparkContext.broadcast(window_sets([tuple(r) for r in items.collect()], words_per_window))
        return documents.mapInArrow(_filter(text, sets, WORDS_PER_HIT, action == "spans"), documents.schema)
    rows = documents.select(F.struct("*").alias("row"), F.col(text).alias("body"))
    marked = mark_contamination(rows, items, "row", "body", "item", "words", words_per_window, pass_bytes)
    if action == "documents":
        return marked.where(~is_contaminated(F.col("n_words"), F.col("n_hit"))).select("row.*")
    schema = f"row {marked.schema['row'].dataType.simpleString()}, body string"
    return marked.select("row", "body", "hit_words").mapInArrow(_cut_marked, schema).select(
        *[F.col("body").alias(c) if c == text else F.col("row").getField(c).alias(c) for c in documents.columns])


def run_benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark overlap of every document: words, hit words, items found and their digest, and the verdict."""
    marked = mark_contamination(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                                spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"), "hit_items")
