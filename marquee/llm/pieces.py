"""Cut texts into a tokenizer's pieces (pre-tokens) with numpy, so that each distinct piece is encoded once.

Byte-pair encoding never merges across pieces: the ids of a text are those of its pieces in order.
Piece boundaries depend on character classes only and are found for many texts at a time; the
``tokenizers`` library then encodes just the distinct pieces.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import regex
from tokenizers import Tokenizer

from marquee.llm import spans

# The two split patterns that are understood: byte-level (a space belongs to the piece after it) and
# word-level (lower-cased, white space dropped, every numeral alone).
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WORD_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_LETTER, _NUMBER, _SPACE, _OTHER = range(4)
# Distinct pieces that a worker remembers.
REMEMBERED = 300_000


class Pieces(NamedTuple):
    """Byte spans of pieces in ``data`` and the text each belongs to; ``special`` is a token id or -1."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    special: np.ndarray


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Class of every code point."""
    points = [*range(0xD800), *range(0xE000, 0x110000)]
    text = "".join(map(chr, points))
    table = np.full(0x110000, _OTHER, dtype=np.uint8)
    for code, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\p{White_Space}+")):
        for match in regex.finditer(pattern, text):
            table[points[match.start()]:points[match.end() - 1] + 1] = code
    table[0xD800:0xE000] = _OTHER
    return table


class PieceTokenizer:
    """A tokenizer file of the ``tokenizers`` library, applied piece by piece."""

    def __init__(self, content: str):
        settings = json.loads(content)
        self.tokenizer = Tokenizer.from_str(content)
        self.special = {t["content"].encode(): t["id"] for t in settings["added_tokens"]}
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in settings["added_tokens"]):
            raise ValueError("added tokens that absorb white space or match normalised text are not supported")
        splitter, normalizer = settings["pre_tokenizer"], settings["normalizer"]
        if splitter["type"] == "ByteLevel" and splitter["use_regex"] and not splitter["add_prefix_space"] and not normalizer:
            self.word_level = False
        elif WORD_LEVEL_PATTERN in json.dumps(splitter, ensure_ascii=False).replace("\\\\", "\\") and normalizer:
            self.word_level = True
        else:
            raise ValueError("the tokenizer splits texts in a way that is not supported")
        self.find_special = re.compile(b"|".join(map(re.escape, self.special))) if self.special else None
        self.known: dict[int, int] = {}
        self._forget()

    def _forget(self) -> None:
        self.known.clear()
        self.ids, self.used = np.zeros(1 << 16, dtype=np.uint32), 0
        self.first, self.count = np.zeros(1 << 16, dtype=np.int64), np.zeros(1 << 16, dtype=np.int64)

    def _segments(self, texts: spans.Texts) -> tuple[spans.Texts, np.ndarray, np.ndarray]:
        """Texts cut at special tokens: the parts, the text of each, and its special id or -1."""
        rows = np.arange(len(texts))
        found = []
        if self.find_special:
            for match in self.find_special.finditer(texts.data[:texts.offsets[-1]].tobytes()):
                row = int(np.searchsorted(texts.offsets, match.start(), side="right")) - 1
                if match.end() <= texts.offsets[row + 1]:
                    found.append((row, match.start(), match.end(), self.special[match[0]]))
        if not found:
            return texts, rows, np.full(len(rows), -1)
        cuts, of_row, special, by_row = [0], [], [], {}
        for row, start, end, token in found:
            by_row.setdefault(row, []).append((start, end, token))
        for row in range(len(texts)):
            for start, end, token in by_row.get(row, []):
                cuts += [start, end]
                of_row += [row, row]
                special += [-1, token]
            cuts.append(int(texts.offsets[row + 1]))
            of_row.append(row)
            special.append(-1)
        return spans.Texts(texts.first, texts.data, np.array(cuts)), np.array(of_row), np.array(special)

    @staticmethod
    def _normalised(texts: spans.Texts) -> spans.Texts:
        """Composed (NFC) and lower-cased character by character."""
        size = int(texts.offsets[-1])
        whole = texts.data[:size].tobytes().decode("utf-8")
        if unicodedata.is_normalized("NFC", whole) and "İ" not in whole:
            # Each character stays one character, though its bytes may differ.
            before = np.concatenate([[0], np.cumsum((texts.data[:size] & 0xC0) != 0x80)])[texts.offsets]
            data = np.frombuffer(whole.replace("Σ", "σ").lower().encode() + bytes(8), dtype=np.uint8)
            heads = np.append(np.flatnonzero((data[:-8] & 0xC0) != 0x80), len(data) - 8)
            return spans.Texts(texts.first, data, heads[before])
        parts = [unicodedata.normalize("NFC", texts.data[a:b].tobytes().decode("utf-8")).replace("Σ", "σ").lower().encode()
                 for a, b in zip(texts.offsets, texts.offsets[1:])]
        offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        return spans.Texts(texts.first, np.frombuffer(b"".join(parts) + bytes(8), dtype=np.uint8), offsets)

    def cut(self, texts: spans.Texts) -> Pieces:
        """All pieces of the texts, in order."""
        texts, of_row, special = self._segments(texts)
        if self.word_level:
            texts = self._normalised(texts)
        size = int(texts.offsets[-1])
        heads = np.flatnonzero((texts.data[:size] & 0xC0) != 0x80)
        chars = np.frombuffer(texts.data[:size].tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
        n = len(chars)
        kind = _classes()[chars]
        edges = np.searchsorted(heads, texts.offsets)
        start = np.ones(n + 1, dtype=bool)
        start[1:n] = kind[1:] != kind[:-1]
        first_of_text = np.zeros(n + 1, dtype=bool)
        first_of_text[edges] = True
        start |= first_of_text
        run_ends = np.flatnonzero(start[1:]) if n else np.zeros(0, np.int64)
        # A lone apostrophe takes the letters of a contraction with it.
        mark = np.flatnonzero((chars == 0x27) & start[:n] & start[1:])
        mark = mark[~first_of_text[mark + 1]]
        if not self.word_level:
            mark = mark[first_of_text[mark] | (chars[mark - 1] != 0x20)]
        if len(mark):
            spare = np.append(chars, [0, 0])
            one, two = spare[mark + 1], np.where(first_of_text[np.minimum(mark + 2, n)], 0, spare[mark + 2])
            short = np.isin(one, [ord(c) for c in "stmd"])
            pair = np.isin(one.astype(np.int64) << 32 | two, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])
            taken = np.where(short, 1, np.where(pair, 2, 0))
            mark, taken = mark[taken > 0], taken[taken > 0]
            start[mark + 1] = False
            start[mark + 1 + taken] = True
        if self.word_level:
            start[:n] |= kind == _NUMBER
        else:
            # The last white-space character before other text stands alone; a plain space joins that text.
            last = run_ends[(kind[run_ends] == _SPACE) & ~first_of_text[run_ends + 1]]
            start[last] = True
            start[last[chars[last] == 0x20] + 1] = False
        begins = np.flatnonzero(start[:n])
        segment = np.searchsorted(edges, begins, side="right") - 1
        byte_at = np.append(heads, size)
        ends = np.append(begins[1:], n) if len(begins) else begins
        starts, ends, token = byte_at[begins], byte_at[ends], special[segment]
        keep = token < 0
        if self.word_level:
            keep &= kind[begins] != _SPACE
        keep |= (token >= 0) & (begins == edges[segment])
        return Pieces(texts.data, starts[keep], ends[keep], of_row[segment[keep]], token[keep])

    def encode_pieces(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[list[int]]:
        """Ids of each piece, by the library's model."""
        text = _byte_letters()[data].tobytes().decode("utf-16-le")
        tokenize = self.tokenizer.model.tokenize
        return [[t.id for t in tokenize(text[a:b])] for a, b in zip(starts.tolist(), ends.tolist())]

    def encode(self, texts: spans.Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the number of ids of each text."""
        pieces = self.cut(texts)
        hashes = spans.hash_spans(pieces.data, pieces.starts, pieces.ends)
        found, example, place = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(found) > REMEMBERED:
            self._forget()
        index = np.fromiter((self.known.get(h, -1) for h in found.tolist()), np.int64, len(found))
        new = np.flatnonzero(index < 0)
        if len(new):
            at = example[new]
            index[new] = self._remember(found[new], self.encode_pieces(pieces.data, pieces.starts[at], pieces.ends[at]))
        which = index[place]
        first, count = self.first[which], self.count[which]
        marks = np.flatnonzero(pieces.special >= 0)
        count[marks] = 1
        to = np.cumsum(count)
        total = int(to[-1]) if len(to) else 0
        ids = self.ids[np.repeat(first - (to - count), count) + np.arange(total)]
        ids[(to - 1)[marks]] = pieces.special[marks]
        return ids, np.bincount(pieces.rows, count, len(texts)).astype(np.int64)

    def _remember(self, hashes: np.ndarray, ids: list[list[int]]) -> np.ndarray:
        """Keep the ids of new pieces; their positions in ``first`` and ``count``."""
        place = np.arange(len(self.known), len(self.known) + len(hashes))
        count = np.fromiter(map(len, ids), np.int64, len(ids))
        total = int(count.sum())
        self.first, self.count = _room(self.first, place[-1] + 1), _room(self.count, place[-1] + 1)
        self.ids = _room(self.ids, self.used + total)
        self.first[place], self.count[place] = self.used + np.cumsum(count) - count, count
        self.ids[self.used:self.used + total] = np.fromiter(chain.from_iterable(ids), np.uint32, total)
        self.used += total
        self.known.update(zip(hashes.tolist(), place.tolist()))
        return place


def _room(array: np.ndarray, size: int) -> np.ndarray:
    """``array``, made longer if it has fewer than ``size`` entries."""
    return array if size <= len(array) else np.concatenate([array, np.zeros(max(size, 2 * len(array)) - len(array), array.dtype)])


@lru_cache(maxsize=1)
def _byte_letters() -> np.ndarray:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    table = np.zeros(256, dtype="<u2")
    table[printable] = printable
    others = np.flatnonzero(table == 0)
    table[others] = 256 + np.arange(len(others))
    return table


@lru_cache(maxsize=1)
def _loaded(content: str) -> PieceTokenizer:
    return PieceTokenizer(content)


def load_tokenizer(content: str) -> PieceTokenizer:
    """The tokenizer of a file's content; a Python worker keeps it, with its known pieces, between tasks."""
    return _loaded(content)

