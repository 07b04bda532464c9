"""Find stretches of words that repeat with a fixed period, and cut each to its first round.

A run of four rounds with period q holds four neighbouring multiples of q that carry the same word, so
comparing the words at the multiples of every q gives all candidates in n log n steps.  How far a candidate
reaches is read from a run-length grammar of the text, built by recompression: equal neighbours become one
block, then chosen pairs become one symbol, and so on until one symbol is left.  Equal stretches get equal
symbols inside, so comparing two places takes a few steps per level instead of a word-by-word scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm import spans

ROUNDS = 4
MIN_WORDS = 6
# Candidates held before their reach is read; a text of one repeated word has about n log n of them.
CANDIDATES_AT_ONCE = 1 << 20


class Level(NamedTuple):
    """A level of the grammar that joins neighbours: blocks of one symbol, or pairs.

    ``above`` is the place of each symbol's parent on the next level, ``heads`` the place of each parent's
    first child (and, last, the number of symbols).
    """

    symbols: np.ndarray
    above: np.ndarray
    heads: np.ndarray
    blocks: bool


def recompress(symbols: np.ndarray) -> list[Level]:
    """Levels of the run-length grammar of ``symbols`` (numbers from 0), from the text itself upwards.

    Pairs join a symbol of one half of the alphabet with a following one of the other half; the halves are
    drawn anew for each level, always alike.  The last level is one symbol without a parent.
    """
    levels, draw, blocks = [], np.random.default_rng(0), True
    while (n := len(symbols)) > 1:
        joined = np.zeros(n, dtype=bool)
        if blocks:
            joined[1:] = symbols[1:] == symbols[:-1]
        else:
            first_half = draw.integers(0, 2, int(symbols.max()) + 1, dtype=np.int8).astype(bool)[symbols]
            joined[1:] = first_half[:-1] & ~first_half[1:]
        heads = np.append(np.flatnonzero(~joined), n)
        if len(heads) <= n:
            levels.append(Level(symbols, np.cumsum(~joined) - 1, heads, blocks))
            size, heads = np.diff(heads), heads[:-1]
            rest = size if blocks else np.where(size > 1, symbols[np.minimum(heads + 1, n - 1)] + 1, 0)
            symbols = np.unique(symbols[heads] * (int(rest.max()) + 1) + rest, return_inverse=True)[1]
        blocks = not blocks
    levels.append(Level(symbols, np.zeros(n, np.int64), np.array([0, n]), False))
    return levels


def common_reach(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of equal symbols from places ``a`` and ``b`` on, for many pairs at once.

    The text must end with a symbol that stands nowhere else, and ``a`` and ``b`` must differ.
    """
    begin, a, b = a, a.copy(), b.copy()
    stopped = np.zeros(len(a), dtype=np.int64)
    going = np.arange(len(a))
    for depth, level in enumerate(levels):
        # Move on until both places begin a parent, or differ.
        moving, risen = going, []
        while len(moving):
            x, y = a[moving], b[moving]
            same = level.symbols[x] == level.symbols[y]
            stopped[moving[~same]] = depth
            moving, x, y = moving[same], x[same], y[same]
            up_x, up_y = level.above[x], level.above[y]
            whole = (level.heads[up_x] == x) & (level.heads[up_y] == y)
            risen.append(moving[whole])
            a[moving[whole]], b[moving[whole]] = up_x[whole], up_y[whole]
            moving, x, y, up_x, up_y = moving[~whole], x[~whole], y[~whole], up_x[~whole], up_y[~whole]
            step = np.minimum(level.heads[up_x + 1] - x, level.heads[up_y + 1] - y) if level.blocks else 1
            a[moving], b[moving] = x + step, y + step
        going = np.concatenate(risen) if risen else going
        if not len(going):
            break
    # Go down again: on each level the first children may still be equal, the next ones are not.
    for depth in range(int(stopped.max(initial=0)), 0, -1):
        level, below = levels[depth - 1], np.flatnonzero(stopped >= depth)
        up_x, up_y = a[below], b[below]
        x, y = level.heads[up_x], level.heads[up_y]
        step = np.minimum(level.heads[up_x + 1] - x, level.heads[up_y + 1] - y) if level.blocks else 1
        step = np.where(level.symbols[x] == level.symbols[y], step, 0)
        a[below], b[below] = x + step, y + step
    return a - begin


def _candidates(words: np.ndarray, counts: np.ndarray, rounds: int) -> Iterator[tuple[np.ndarray, int]]:
    """(places, period) where ``rounds`` words of one text, a period apart, are equal.

    ``words`` holds texts of falling word ``counts``, each followed by one more entry.
    """
    ends = np.cumsum(counts + 1)
    periods = np.arange(1, int(counts.max(initial=0)) // rounds + 1)
    long_enough = ends[np.searchsorted(-counts, -rounds * periods, side="right") - 1]
    for period, end in zip(periods.tolist(), long_enough.tolist()):
        grid = words[:end:period]
        equal = np.flatnonzero(grid[1:] == grid[:-1])
        if len(equal) < rounds - 1:
            continue
        places = equal[:len(equal) - rounds + 2][equal[rounds - 2:] - equal[:len(equal) - rounds + 2] == rounds - 2] * period
        if len(places):
            last = places + (rounds - 1) * period
            places = places[np.searchsorted(ends, places, side="right") == np.searchsorted(ends, last, side="right")]
            yield places, period


def _resolve(texts: list[list[bytes]], starts: np.ndarray, found: list[tuple[np.ndarray, int]]) -> np.ndarray:
    """Runs (text, start, end, period) around candidates at places of the joined texts that begin at ``starts``."""
    places = np.concatenate([p for p, _ in found])
    periods = np.repeat([q for _, q in found], [len(p) for p, _ in found])
    text = np.searchsorted(starts, places, side="right") - 1
    used = np.unique(text)
    # Exact numbers for the words of these texts, with a mark of its own before, between and after them.
    number: dict[bytes, int] = {}
    pieces = [np.array([number.setdefault(w, len(number)) for w in texts[t]], dtype=np.int64) for t in used.tolist()]
    lengths = np.array([len(p) + 1 for p in pieces])
    symbols = np.empty(int(lengths.sum()) + 1, dtype=np.int64)
    begins = np.cumsum(lengths) - lengths + 1
    for i, (begin, piece) in enumerate(zip(begins.tolist(), pieces)):
        symbols[begin - 1] = len(number) + i
        symbols[begin:begin + len(piece)] = piece
    symbols[-1] = len(number) + len(pieces)
    shift = (begins - starts[used])[np.searchsorted(used, text)]
    at = places + shift
    ahead = common_reach(recompress(symbols), at, at + periods)
    back = common_reach(recompress(symbols[::-1]), len(symbols) - at, len(symbols) - at - periods)
    begin = begins[np.searchsorted(used, text)]
    return np.stack([text, at - back - begin, at + periods + ahead - begin, periods], axis=1)


def find_runs(texts: list[list[bytes]], hashes: np.ndarray, rounds: int = ROUNDS, min_words: int = MIN_WORDS) -> list[np.ndarray]:
    """Runs (start, end, period) of every text, by start and period; ``hashes`` has the hash of each word in turn."""
    counts = np.array([len(t) for t in texts], dtype=np.int64)
    order = np.argsort(-counts, kind="stable")
    sizes = counts[order]
    # Longest texts first, so that long periods only meet texts that can hold them.
    first = np.cumsum(counts) - counts
    starts = np.cumsum(sizes + 1) - sizes - 1
    words = np.arange(int((counts + 1).sum()), dtype=np.uint64)
    for old, new, size in zip(first[order].tolist(), starts.tolist(), sizes.tolist()):
        words[new:new + size] = hashes[old:old + size]
    ranked = [texts[i] for i in order.tolist()]
    runs, found, held = np.zeros((0, 4), dtype=np.int64), [], 0

    def settle() -> np.ndarray:
        new = _resolve(ranked, starts, found)
        size = new[:, 2] - new[:, 1]
        new = new[size >= np.maximum(min_words, rounds * new[:, 3])]
        new = np.concatenate([runs, new])
        new = new[np.lexsort((new[:, 3], new[:, 2], new[:, 1], new[:, 0]))]
        once = np.ones(len(new), dtype=bool)
        once[1:] = (new[1:, :3] != new[:-1, :3]).any(axis=1)
        return new[once]

    for places, period in _candidates(words, sizes, rounds):
        found.append((places, period))
        held += len(places)
        if held >= CANDIDATES_AT_ONCE:
            runs, found, held = settle(), [], 0
    if found:
        runs = settle()
    cuts = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
    out: list[np.ndarray] = [runs[:0, 1:]] * len(texts)
    for i, a, b in zip(order.tolist(), cuts, cuts[1:]):
        part = runs[a:b, 1:]
        out[i] = part[np.lexsort((part[:, 2], part[:, 0]))]
    return out


def _collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    if len(runs):
        words = compress(words, ~spans.covered(len(words), runs[:, 0] + runs[:, 2], runs[:, 1]))
    return b" ".join(words)


def collapse_runs(documents: DataFrame, id_column: str = "doc_id", text: str = "text",
                  rounds: int = ROUNDS, min_words: int = MIN_WORDS) -> DataFrame:
    """Runs of repeated words in each text, and the text with every run cut to its first round.

    Words are separated by ASCII white space and compared exactly.  A run is a longest stretch with smallest
    period q (words q apart are equal) of at least ``rounds`` * q and ``min_words`` words.  Returns one row per
    input row: ``id_column``, ``runs`` (``start`` and ``length`` in words, ``period``; by start, then period)
    and ``collapsed``: the words outside later rounds, joined by one space.  Null and empty texts have no runs
    and an empty ``collapsed``.  Other columns are ignored; rows are neither compared nor dropped.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in spans.text_slices(batch.column("body")):
                edges = part.offsets.tolist()
                texts = [part.data[a:b].tobytes().split() for a, b in zip(edges, edges[1:])]
                words = spans.find_words(part, spans.NOT_SPACE)
                found = find_runs(texts, spans.hash_spans(part.data, words.starts, words.ends), rounds, min_words)
                runs = [[{"start": s, "length": e - s, "period": q} for s, e, q in r.tolist()] for r in found]
                kept = [_collapse(t, r) for t, r in zip(texts, found)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(part.first, len(part)), pa.array(runs, kind), pa.array(kept).cast(pa.string())],
                    names=["id", "runs", "collapsed"])

    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    rows = documents.select(F.col(id_column).alias("id"), F.col(text).alias("body"))
    schema = (f"id {rows.schema['id'].dataType.simpleString()}, "
              "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
    return rows.mapInArrow(collapse, schema).withColumnRenamed("id", id_column)


def run_facts(documents: DataFrame) -> DataFrame:
    """Per document: number of runs, the longest one (ties: first, then shortest period), and digests.

    ``runs_sha256`` covers one line ``start,length,period`` per run, ``collapsed_sha256`` the collapsed text;
    ``exponent_milli`` is the longest run's length in thousandths of its period.
    """
    longest = F.array_sort("runs", lambda x, y: F.when(
        F.struct(-x["length"], x["start"], x["period"]) < F.struct(-y["length"], y["start"], y["period"]), -1).otherwise(1))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (collapse_runs(documents)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.get(longest, F.lit(0)).alias("top"),
                    F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", "top.start", "top.length", "top.period",
                    F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
                    "runs_sha256", "collapsed_sha256"))
