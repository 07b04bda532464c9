import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marquee.llm import token_files
from marquee.llm.pieces import PieceTokenizer
from marquee.llm.spans import text_slices

PARTS = ["'", "'s", "'re", "''", " ", "  ", "\n", "\t", " ", "a", "B", "don't", "É", "é", "İ", "ΑΣ", "1", "²", "日本",
         "!", "..", "<|endoftext|>", "<|ENDOFTEXT|>", "<|", "😀", "_", "\x1c", "\x85", "'t", "x's", "Ⅷ", "\x00"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def content(request):
    return Path(os.environ["TOKENIZER_DIR"], request.param).read_text()


def made_up_texts(n=3000, seed=1):
    rng = random.Random(seed)
    return [None, ""] + ["".join(rng.choice(PARTS) for _ in range(rng.randrange(12))) for _ in range(n)]


def test_pieces_give_the_library_ids(content):
    texts, ours, library = made_up_texts(), PieceTokenizer(content), Tokenizer.from_str(content)
    got = []
    for part in text_slices(pa.array(texts), 5000):
        ids, counts = ours.encode(part)
        got += [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])]
    assert got == [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 300), max_size=2500))
def test_blocks_round_trip(values):
    blocks = token_files.encode_blocks(np.array(values, dtype=np.uint64))
    starts = np.cumsum([0, *map(len, blocks)])[:-1]
    assert token_files.decode_blocks(b"".join(blocks), starts, len(values)).tolist() == values


def test_outliers_do_not_widen_a_block():
    values = np.full(token_files.BLOCK, 3, dtype=np.uint64)
    values[::100] = 1 << 40
    values[1] = 0
    assert len(token_files.encode_blocks(values)[0]) < token_files.BLOCK // 2


def test_documents_round_trip_in_order(make, tmp_path, spark):
    content = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    texts = made_up_texts(400) + ["long " * 30000]
    ids = list(range(-3, len(texts) - 3))
    random.Random(2).shuffle(ids)
    table = make([*zip(ids, texts), (None, "no id"), (5, "repeated"), (5, "repeated")], "doc_id long, text string")
    token_files.write_token_files(table, content, str(tmp_path / "out"), file_text_bytes=20_000)
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "out")).collect(), key=lambda r: r["start"])
    assert len({*os.listdir(tmp_path / "out")}) > 4
    order = [r["doc_id"] for r in rows]
    assert order[0] is None and order[1:] == sorted(order[1:]) and len(order) == len(texts) + 3
    library, at = Tokenizer.from_str(content), 0
    by_id = dict(zip(ids, texts)) | {None: "no id"}
    for r in rows:
        assert r["start"] == at
        got = np.frombuffer(r["token_ids"], "<u4").tolist()
        at += len(got)
        if r["doc_id"] != 5:
            assert got == library.encode(by_id[r["doc_id"]] or "", add_special_tokens=False).ids + [2]
    digests = {r["start"]: r for r in token_files.token_digests(table, content).collect()}
    for r in rows:
        assert digests[r["start"]]["ids_crc32"] == zlib.crc32(r["token_ids"]) and digests[r["start"]]["n_tokens"] == len(r["token_ids"]) // 4


def test_empty_table(make):
    content = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    assert token_files.token_digests(make([], "doc_id long, text string"), content).count() == 0


def test_files_are_ordered_by_number(make):
    names = [f"file:/x/part-{n}-5-ab-c000.txt" for n in ("100000", "99999", "00002", "1000000")]
    rows = make([(n,) for n in names], "path string").orderBy(token_files.part_number("path")).collect()
    assert [r["path"] for r in rows] == [names[2], names[1], names[0], names[3]]
