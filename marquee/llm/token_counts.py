"""Token counts of whole texts without materialising their ids.

Each slice of documents keeps how often every document uses each of the slice's distinct pieces
(pre-tokens).  Pieces of all slices meet by hash, each distinct one is encoded once, and only the number
of its tokens goes back to be summed over the documents' frequencies.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import spans
from marquee.llm.pieces import load_tokenizer
from marquee.llm.token_files import pack_values, unpack_values
from marquee.plans.output import fresh_output_path
from marquee.session import shuffle_partitions

# Larger slices repeat fewer pieces between them but take more memory.
SLICE_BYTES = 4 << 20
CONTEXT_TOKENS = 2048


def _lists(values: pa.Array, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), values)


def _frequencies(content, buckets: int):
    """One row per slice: its documents, their piece frequencies, and its distinct pieces by bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(content.value)
        for batch in batches:
            for texts in spans.text_slices(batch.column("body"), SLICE_BYTES):
                cut = tokenizer.cut(texts)
                plain = cut.special < 0
                starts, ends, rows = cut.starts[plain], cut.ends[plain], cut.rows[plain]
                hashes = spans.hash_spans(cut.data, starts, ends)
                found, example, place = np.unique(hashes, return_index=True, return_inverse=True)
                # Ranges of hashes are buckets, so the pieces of one lie together.
                bucket = ((found >> np.uint64(32)).astype(np.int64) * buckets) >> 32
                size = ends[example] - starts[example]
                at = np.repeat(starts[example] - (np.cumsum(size) - size), size) + np.arange(size.sum())
                offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
                strings = pa.Array.from_buffers(pa.binary(), len(found), [None, pa.py_buffer(offsets), pa.py_buffer(cut.data[at])])
                uses, times = np.unique(rows * max(len(found), 1) + place, return_counts=True)
                by_row = np.bincount(uses // max(len(found), 1), minlength=len(texts))
                yield pa.RecordBatch.from_arrays([
                    _lists(batch.column("id").slice(texts.first, len(texts)), [len(texts)]),
                    _lists(pa.array(np.diff(texts.offsets), pa.int64()), [len(texts)]),
                    _lists(pa.array(np.bincount(cut.rows[~plain], minlength=len(texts)), pa.int64()), [len(texts)]),
                    _lists(pa.array(by_row, pa.int32()), [len(texts)]),
                    # Documents use pieces in ascending order, so all numbers are small and pack well.
                    pa.array([pack_values(np.diff(uses, prepend=0))], pa.binary()),
                    pa.array([pack_values(times)], pa.binary()),
                    _lists(_lists(strings, np.bincount(bucket, minlength=buckets)), [buckets])],
                    names=["ids", "n_bytes", "special", "distinct", "uses", "times", "buckets"])

    return count


def _encode_bucket(content):
    """Tokens of each piece of a bucket, for every slice; equal pieces are encoded once."""

    def encode(table: pa.Table) -> pa.Table:
        tokenizer = load_tokenizer(content.value)
        lists = table.column("pieces").combine_chunks()
        coded = lists.flatten().dictionary_encode()
        pieces = coded.dictionary
        ends = np.cumsum(pc.binary_length(pieces).to_numpy(zero_copy_only=False))
        data = np.frombuffer(b"".join(pieces.to_pylist()), dtype=np.uint8)
        tokens = np.zeros(len(pieces), dtype=np.int32)
        starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
        for lo in range(0, len(pieces), 1 << 14):
            part = slice(lo, lo + (1 << 14))
            base = int(starts[lo])
            ids = tokenizer.encode_pieces(data[base:int(ends[part][-1])], starts[part] - base, ends[part] - base)
            tokens[part] = [len(x) for x in ids]
        counts = pa.array(tokens[coded.indices.to_numpy()], pa.int32())
        return pa.table({"slice": table.column("slice"), "bucket": table.column("bucket"),
                         "tokens": _lists(counts, pc.list_value_length(lists).to_numpy())})

    return encode


def _sum_slice(frequencies: pa.Table, tokens: pa.Table) -> pa.Table:
    """Tokens of each document of one slice."""
    get = lambda name: frequencies.column(name).combine_chunks().flatten()
    per_piece = tokens.sort_by("bucket").column("tokens").combine_chunks().flatten().to_numpy()
    distinct = get("distinct").to_numpy()
    unpack = lambda name: unpack_values(frequencies.column(name)[0].as_py()).astype(np.int64)
    piece = np.cumsum(unpack("uses")) % max(len(per_piece), 1)
    used = np.concatenate([[0], np.cumsum(per_piece[piece] * unpack("times"))])
    ends = np.cumsum(distinct)
    return pa.table({"id": get("ids"), "n_bytes": get("n_bytes"),
                     "n_tokens": pa.array(used[ends] - used[ends - distinct] + get("special").to_numpy())})


def count_tokens(documents: DataFrame, tokenizer: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``id_column``, ``n_bytes`` (UTF-8) and ``n_tokens`` of each text, one row per input row.

    ``tokenizer`` is the content of a ``tokenizers`` file; no begin or end tokens are added, and special
    strings inside a text count as one token each.  Null and empty texts have no tokens.
    """
    spark, buckets = documents.sparkSession, shuffle_partitions(documents.sparkSession)
    content = spark.sparkContext.broadcast(tokenizer)
    rows = documents.select(F.col(id_column).alias("id"), F.col(text).alias("body"))
    id_type = rows.schema["id"].dataType.simpleString()
    slices = rows.mapInArrow(_frequencies(content, buckets), (
        f"ids array<{id_type}>, n_bytes array<bigint>, special array<bigint>, distinct array<int>, uses binary, "
        "times binary, buckets array<array<binary>>")).withColumn("slice", F.monotonically_increasing_id())
    stored = fresh_output_path(spark, "piece_frequencies")
    slices.write.option("compression", "zstd").parquet(stored)
    slices = spark.read.parquet(stored)
    tokens = (slices.select("slice", F.posexplode("buckets").alias("bucket", "pieces")).groupBy("bucket")
              .applyInArrow(_encode_bucket(content), "slice bigint, bucket int, tokens array<int>"))
    return (slices.drop("buckets").groupBy("slice").cogroup(tokens.groupBy("slice"))
            .applyInArrow(_sum_slice, f"id {id_type}, n_bytes bigint, n_tokens bigint").withColumnRenamed("id", id_column))


def run_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``CONTEXT_TOKENS``.

    The tokenizer is ``word_bpe_49k.json`` in ``tokenizer_dir`` (default: the folder that TOKENIZER_DIR names).
    """
    content = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    counts = count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), content)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
