"""Token-id files in patched frame-of-reference blocks.

A file holds the tokens of consecutive documents.  Its ids are cut into blocks of ``BLOCK`` values; each
block subtracts its minimum and packs the differences at the width that fits most of them, and keeps the
few that need more bits in a list of exceptions.  Document ids and lengths are stored the same way.

Layout (packed words little-endian, the trailer's integers big-endian)::

    frames     each: packed blocks of one column, then a line feed
    index      JSON: per column its length and the start of every block in the file
    trailer    tokens (8 bytes), length of the index (8 bytes), b"PFOR1\\n"

Files are written and read by Spark, so any storage that Spark reaches will do.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm import spans
from marquee.llm.pieces import load_tokenizer
from marquee.operators.lookup import join_lookup
from marquee.plans.output import fresh_output_path

BLOCK = 1024
# Share of a block's values that its packed width must fit; the others become exceptions.
FITTING = 0.95
END_ID = 2
MAGIC = b"PFOR1"
TRAILER = 8 + 8 + len(MAGIC)
# Text that one file's documents hold, on average.
FILE_TEXT_BYTES = 8 << 20
COLUMNS = ("ids", "lengths", "documents", "unnamed")


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of ``BLOCK`` values below 2**width as rows of BLOCK * width / 64 words."""
    lanes = values.reshape(len(values), BLOCK // 64, 64)
    out = np.zeros((len(values), BLOCK // 64, width), dtype=np.uint64)
    for i in range(64 if width else 0):
        word, bit = divmod(i * width, 64)
        out[:, :, word] |= lanes[:, :, i] << np.uint64(bit)
        if bit + width > 64:
            out[:, :, word + 1] |= lanes[:, :, i] >> np.uint64(64 - bit)
    return out.reshape(len(values), -1)


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    lanes = words.reshape(len(words), BLOCK // 64, width)
    out = np.zeros((len(words), BLOCK // 64, 64), dtype=np.uint64)
    mask = np.uint64((1 << width) - 1)
    for i in range(64 if width else 0):
        word, bit = divmod(i * width, 64)
        out[:, :, i] = lanes[:, :, word] >> np.uint64(bit)
        if bit + width > 64:
            out[:, :, i] |= lanes[:, :, word + 1] << np.uint64(64 - bit)
    return (out & mask).reshape(len(words), BLOCK)


def _bits(values: np.ndarray) -> np.ndarray:
    """Number of bits each value needs."""
    spread = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        spread |= spread >> np.uint64(shift)
    return np.bitwise_count(spread)


def encode_blocks(values: np.ndarray) -> list[bytes]:
    """Encode unsigned 64-bit values; one byte string per block of ``BLOCK`` (the last is filled up with its minimum).

    A block is its minimum (8 bytes), width (1), number of exceptions (2), the packed words, then the
    positions (2 each) and upper parts (8 each) of the exceptions.
    """
    n = -(-len(values) // BLOCK)
    padded = np.full(n * BLOCK, values[len(values) // BLOCK * BLOCK:].min() if len(values) % BLOCK else 0, dtype=np.uint64)
    padded[:len(values)] = values
    rows = padded.reshape(n, BLOCK)
    least = rows.min(axis=1)
    rows = rows - least[:, None]
    bits = _bits(rows)
    widths = np.partition(bits, int(FITTING * BLOCK) - 1, axis=1)[:, int(FITTING * BLOCK) - 1]
    out: list[bytes] = [b""] * n
    for width in np.unique(widths).tolist():
        which = np.flatnonzero(widths == width)
        part = rows[which]
        packed = _pack(part & np.uint64((1 << width) - 1), width)
        over_row, over_at = np.nonzero(bits[which] > width)
        upper = part[over_row, over_at] >> np.uint64(width) if width < 64 else over_at.astype(np.uint64)
        cuts = np.searchsorted(over_row, np.arange(len(which) + 1)).tolist()
        over_at = over_at.astype("<u2")
        for k, block in enumerate(which.tolist()):
            lo, hi = cuts[k], cuts[k + 1]
            out[block] = (int(least[block]).to_bytes(8, "little") + bytes([width]) + (hi - lo).to_bytes(2, "little")
                          + packed[k].tobytes() + over_at[lo:hi].tobytes() + upper[lo:hi].tobytes())
    return out


def decode_blocks(data: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` values whose blocks begin at ``starts``."""
    rows = np.zeros((len(starts), BLOCK), dtype=np.uint64)
    raw = np.frombuffer(data, dtype=np.uint8)
    starts = np.asarray(starts, dtype=np.int64)
    widths = raw[starts + 8] if len(starts) else np.zeros(0, np.uint8)
    for width in np.unique(widths).tolist():
        which = np.flatnonzero(widths == width)
        words = np.stack([np.frombuffer(data, "<u8", BLOCK // 64 * width, s + 11) for s in starts[which].tolist()])
        rows[which] = _unpack(words, width)
    for i, s in enumerate(starts.tolist()):
        over, width = int.from_bytes(data[s + 9:s + 11], "little"), int(widths[i])
        if over:
            at = s + 11 + BLOCK // 8 * width
            rows[i, np.frombuffer(data, "<u2", over, at)] |= np.frombuffer(data, "<u8", over, at + 2 * over) << np.uint64(width)
        rows[i] += np.uint64(int.from_bytes(data[s:s + 8], "little"))
    return rows.reshape(-1)[:length]


def pack_values(values: np.ndarray) -> bytes:
    """One byte string of all blocks of ``values``, for ``unpack_values``: their number, block sizes and blocks."""
    blocks = encode_blocks(values.astype(np.uint64))
    return len(values).to_bytes(8, "little") + np.array([len(b) for b in blocks], dtype="<u4").tobytes() + b"".join(blocks)


def unpack_values(data: bytes) -> np.ndarray:
    """The values that ``pack_values`` packed."""
    length = int.from_bytes(data[:8], "little")
    blocks = -(-length // BLOCK)
    sizes = np.frombuffer(data, "<u4", blocks, 8).astype(np.int64)
    return decode_blocks(data, 8 + 4 * blocks + np.cumsum(sizes) - sizes, length)


class _FileWriter:
    """Collects the columns of one file and hands out its bytes a frame at a time."""

    def __init__(self):
        self.waiting = {c: [] for c in COLUMNS}
        self.length, self.starts, self.at = dict.fromkeys(COLUMNS, 0), {c: [] for c in COLUMNS}, 0

    def add(self, column: str, values: np.ndarray) -> None:
        self.waiting[column].append(values.astype(np.uint64))

    def frame(self, column: str, last: bool = False) -> Iterator[bytes]:
        """Whole blocks that are waiting, and on ``last`` the rest."""
        values = np.concatenate([np.zeros(0, np.uint64), *self.waiting[column]])
        whole = len(values) if last else len(values) // BLOCK * BLOCK
        self.waiting[column] = [values[whole:]]
        if whole:
            blocks = encode_blocks(values[:whole])
            sizes = np.array([len(b) for b in blocks])
            self.starts[column] += (self.at + np.cumsum(sizes) - sizes).tolist()
            self.length[column] += whole
            self.at += int(sizes.sum()) + 1
            yield b"".join(blocks)

    def finish(self) -> Iterator[bytes]:
        for column in COLUMNS:
            yield from self.frame(column, last=True)
        index = json.dumps({c: [self.length[c], self.starts[c]] for c in COLUMNS}).encode()
        yield index + self.length["ids"].to_bytes(8, "big") + len(index).to_bytes(8, "big") + MAGIC


def read_file(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(ids, lengths, document ids, whether a document has no id) of one file."""
    if data[-len(MAGIC) - 1:-1] != MAGIC:
        raise ValueError("not a token-id file, or cut short")
    end = len(data) - 1 - TRAILER
    size = int.from_bytes(data[end + 8:end + 16], "big")
    index = json.loads(data[end - size:end])
    ids, lengths, documents, unnamed = (decode_blocks(data, index[c][1], index[c][0]) for c in COLUMNS)
    return ids.astype("<u4"), lengths.astype(np.int64), documents.view(np.int64), unnamed.astype(bool)


def _encoder(content, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, out, some = load_tokenizer(content.value), _FileWriter(), False
        row = lambda frame: pa.RecordBatch.from_arrays([pa.array([frame], pa.binary())], names=["frame"])
        for batch in batches:
            some |= len(batch) > 0
            ids = batch.column("id")
            out.add("documents", ids.fill_null(0).to_numpy(zero_copy_only=False))
            out.add("unnamed", ids.is_null().to_numpy(zero_copy_only=False))
            for texts in spans.text_slices(batch.column("body")):
                tokens, counts = tokenizer.encode(texts)
                ended = np.insert(tokens, np.cumsum(counts), end_id)
                out.add("ids", ended)
                out.add("lengths", counts + 1)
                yield from map(row, out.frame("ids"))
        if some:
            yield from map(row, out.finish())

    return encode


def write_token_files(documents: DataFrame, tokenizer: str, path: str, id_column: str = "doc_id", text: str = "text",
                      end_id: int = END_ID, file_text_bytes: int = FILE_TEXT_BYTES) -> None:
    """Encode texts with a ``tokenizers`` file (its content, not its path) and write them to the new folder ``path``.

    Documents lie in ascending order of their integer ids (null first, repeated ids by text), each followed by
    ``end_id``.  Null texts count as empty.  The part numbers in the file names rise in the order of the documents.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("body"))
    size = rows.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    content = spark.sparkContext.broadcast(tokenizer)
    (rows.repartitionByRange(max(1, -(-size // file_text_bytes)), "id").sortWithinPartitions("id", F.xxhash64("body"))
     .mapInArrow(_encoder(content, end_id), "frame binary").select(F.col("frame").cast("string"))
     .write.option("maxRecordsPerFile", 0).option("compression", "none").text(path))


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for data, base in zip(batch.column("content"), batch.column("base").to_pylist()):
            ids, lengths, documents, unnamed = read_file(data.as_buffer().to_pybytes())
            ends = np.cumsum(lengths)
            # A few documents at a time, so that a file's ids are not all copied at once.
            for lo in range(0, len(ends), 1024):
                hi = min(lo + 1024, len(ends))
                first = int(ends[lo] - lengths[lo])
                offsets = np.concatenate([[0], ends[lo:hi] - first]) * 4
                tokens = pa.LargeBinaryArray.from_buffers(pa.large_binary(), hi - lo, [None, pa.py_buffer(offsets.astype(np.int64)),
                                                          pa.py_buffer(ids[first:ends[hi - 1]])]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(documents[lo:hi], mask=unnamed[lo:hi]), pa.array(base + ends[lo:hi] - lengths[lo:hi]), tokens],
                    names=["doc_id", "start", "token_ids"])


def part_number(path: str) -> Column:
    """The number in the file name that Spark gives to the output of a task."""
    return F.regexp_extract(path, r"part-(\d+)[^/]*$", 1).cast("long")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a folder of token-id files: ``doc_id``, ``start`` (ids of all documents before it) and
    ``token_ids`` (its ids with the end id, as little-endian unsigned 32-bit integers)."""
    files = spark.read.format("binaryFile").load(path)
    # One row per file, so a window over all of them stays small; only their last bytes are looked at here.
    tokens = F.conv(F.hex(F.substring("content", -TRAILER - 1, 8)), 16, 10).cast("long")
    # Names carry the part's number, padded to five digits only, so it is the number that orders them.
    before = Window.orderBy(part_number("path")).rowsBetween(Window.unboundedPreceding, -1)
    bases = (files.select("path", tokens.alias("tokens"))
             .select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base")))
    return (join_lookup(files.select("path", "content"), bases, "path", "inner").select("content", "base")
            .mapInArrow(_decode, "doc_id bigint, start bigint, token_ids binary"))


def run_token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of every document to token-id files, read them back, and describe each document's ids.

    The tokenizer is ``byte_bpe_50k.json`` in ``tokenizer_dir`` (default: the folder that TOKENIZER_DIR names).
    """
    content = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    return token_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"), content)


def token_digests(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Write ``documents`` to new token-id files and return, as read from them, each document's place, count and checksum."""
    path = fresh_output_path(documents.sparkSession, "token_files")
    write_token_files(documents, tokenizer, path)
    return read_token_files(documents.sparkSession, path).select(
        "doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"))
