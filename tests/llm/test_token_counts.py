import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from marquee.llm.token_counts import count_tokens


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_match_the_library(make, name):
    content = Path(os.environ["TOKENIZER_DIR"], name).read_text()
    rng = random.Random(8)
    parts = ["Word", " ", "  ", "it's", "\n", "É", "é", "12", "日本", "<|endoftext|>", "!?", "İ", "unhappily", "\t"]
    texts = [None, "", " ", "same", "same"] + ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(500)]
    texts.append("very long text " * 60000)
    rows = [(i % 400 or None, t, 1) for i, t in enumerate(texts)]
    got = count_tokens(make(rows, "doc_id long, text string, n_tokens int").repartition(3), content).collect()
    library = Tokenizer.from_str(content)
    expected = [(i or 0, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t, _ in rows]
    assert sorted((r["doc_id"] or 0, r["n_bytes"], r["n_tokens"]) for r in got) == sorted(expected)


def test_empty_table(make):
    content = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    assert count_tokens(make([], "doc_id string, text string"), content).count() == 0
