"""Find licence texts, standard headers and mentions in documents by conditional compression.

Text that a licence template explains compresses much better when the template serves as dictionary.
Every stretch of a document that shares a short run of words with a template is a candidate block: it is
compressed with that template, blocks are ranked by the bytes saved, and the best are confirmed word by word.

No notice is lost on the way.  A notice may differ from its template in one word of ten, so between the
changes some run of words always stands as in the template, and runs are looked up from every word of a
document, wherever its lines and sentences begin.
"""

from __future__ import annotations

import difflib
import re
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from importlib import resources
from itertools import product
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Headers that publishers ask authors to put into their files, and openings that often stand for the whole text.
HEADERS = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                  "compliance with the License. You may obtain a copy of the License at",
    "GPL-3.0-or-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                        "General Public License as published by the Free Software Foundation, either version 3 of the "
                        "License, or (at your option) any later version.",
    "GPL-2.0-or-later": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                        "General Public License as published by the Free Software Foundation; either version 2 of the "
                        "License, or (at your option) any later version.",
    "AGPL-3.0-or-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                         "Affero General Public License as published by the Free Software Foundation, either version 3 of "
                         "the License, or (at your option) any later version.",
    "LGPL-3.0-or-later": "This library is free software: you can redistribute it and/or modify it under the terms of the GNU "
                         "Lesser General Public License as published by the Free Software Foundation, either version 3 of "
                         "the License, or (at your option) any later version.",
    "LGPL-2.1-or-later": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
                         "Lesser General Public License as published by the Free Software Foundation; either version 2.1 of "
                         "the License, or (at your option) any later version.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC0-1.0": "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring "
               "rights to this software to the public domain worldwide. This software is distributed without any warranty.",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the \"Software\"), to deal in the Software without restriction",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
           "following conditions are met:",
}
# Names by which texts mention a licence, and those that also take a version.
NAMES = {
    "MIT": ["MIT License", "MIT licensed"],
    "ISC": ["ISC License"],
    "BSD": ["BSD License", "BSD licensed"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License"],
    "Unlicense": ["The Unlicense"],
    "CC0-1.0": ["CC0"],
    "Apache-2.0": ["Apache 2.0"],
}
VERSIONED_NAMES = {
    "Apache": (["Apache License"], ["2.0"]),
    "GPL": (["GNU General Public License", "GNU GPL", "GPL"], ["2.0", "3.0"]),
    "LGPL": (["GNU Lesser General Public License", "GNU LGPL", "LGPL"], ["2.1", "3.0"]),
    "AGPL": (["GNU Affero General Public License", "GNU AGPL", "AGPL"], ["3.0"]),
    "MPL": (["Mozilla Public License", "MPL"], ["1.1", "2.0"]),
}
CC_ELEMENTS = {"BY": "Attribution", "NC": "NonCommercial", "ND": "NoDerivatives", "SA": "ShareAlike"}
CC_LICENSES = ["BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"]
CC_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]
# Only texts that hold one of these are read word by word; every template holds one, every long template several.
CUES = (r"(?i)licen[sc]e|permission|permitted|redistribut|free software|public domain|creative commons|"
        r"\bCC[ \-]BY|\bCC0|GPL|\bMPL|\bApache|\bBSD")
# Share of a template's words that may be missing or added, and the least reduction in size worth comparing.
WORDING_SLACK = 0.1
LEAST_REDUCTION = 0.25
# Words of the runs that propose a block; a template with fewer intact words between its allowed changes uses shorter runs.
RUN_WORDS = 6
# Words that name another licence of the same family: a notice that adds one is not the template's.
FAMILY_WORDS = {"affero", "lesser"}

_WORD = re.compile(r"[^\W_]+(?:\.[0-9]+)*")
SCHEMA = ("start bigint, license string, form string, reduction double, template_words int, missing array<string>, "
          "added array<string>, notice string")


class Template(NamedTuple):
    """Wording of one licence; ``form`` is text (the whole licence), header or name."""

    license: str
    form: str
    words: tuple[str, ...]

    @property
    def slack(self) -> int:
        """Words that may be missing or added; names must stand exactly."""
        return 0 if self.form == "name" else int(len(self.words) * WORDING_SLACK)


class Notice(NamedTuple):
    """A confirmed notice: words ``first`` to ``last`` of the document."""

    first: int
    last: int
    template: Template
    reduction: float
    missing: list[str]
    added: list[str]

    @property
    def agreement(self) -> int:
        return len(self.template.words) - 2 * (len(self.missing) + len(self.added))


def _words(text: str) -> tuple[str, ...]:
    return tuple(_spelling(w) for w in _WORD.findall(text))


def _spelling(word: str) -> str:
    return word.lower().replace("licence", "license")


def _names() -> Iterator[tuple[str, str]]:
    """(licence, name) of every short mention, by name and version."""
    for license_id, names in NAMES.items():
        yield from ((license_id, name) for name in names)
    for family, (names, versions) in VERSIONED_NAMES.items():
        yield from ((family, name) for name in names)
        for name, version in product(names, versions):
            for number in {version, version.removesuffix(".0")}:
                for sign in (" ", " v", " v. ", " version ", *["v"] * name.isupper()):
                    yield f"{family}-{version}", f"{name}{sign}{number}"
    for parts, version in product(CC_LICENSES, CC_VERSIONS):
        words = " ".join(CC_ELEMENTS[p] for p in parts.split("-"))
        apart = words.replace("NonC", "Non C").replace("NoD", "No D").replace("ShareA", "Share A")
        for name in {f"CC {parts}", f"Creative Commons {parts}", f"Creative Commons {words}", f"Creative Commons {apart}"}:
            yield f"CC-{parts}-{version}", f"{name} {version}"
            yield f"CC-{parts}-{version}", f"{name} License {version}"


@lru_cache(maxsize=1)
def templates() -> tuple[Template, ...]:
    """Whole licences, headers and names."""
    texts = sorted(resources.files("marquee.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name)
    whole = [Template(f.name.removesuffix(".txt"), "text", _words(f.read_text("utf-8"))) for f in texts]
    headers = [Template(license_id, "header", _words(text)) for license_id, text in HEADERS.items()]
    names = {_words(name): Template(license_id, "name", _words(name)) for license_id, name in _names()}
    for license_id in {*HEADERS, *[t.license for t in names.values()]}:
        tag = _words(f"SPDX-License-Identifier: {license_id}")
        names[tag] = Template(license_id, "name", tag)
    return *whole, *headers, *names.values()


@lru_cache(maxsize=1)
def _runs() -> dict[str, dict[int, dict[tuple[str, ...], list[tuple[int, int]]]]]:
    """By first word and length: runs of words, with the templates that hold them and where."""
    runs: dict = defaultdict(lambda: defaultdict(lambda: defaultdict(list)))
    for t, template in enumerate(templates()):
        n, slack = len(template.words), template.slack
        # So many words stand together between the allowed changes, wherever these fall.
        width = min(RUN_WORDS, -(-(n - slack) // (slack + 1)))
        for at in range(n - width + 1 if slack else 1):
            run = template.words[at:at + width]
            runs[run[0]][width][run].append((t, at))
    return {first: {width: dict(found) for width, found in by_width.items()} for first, by_width in runs.items()}


@lru_cache(maxsize=None)
def _compressor(template: Template | None) -> zstandard.ZstdCompressor:
    if template is None:
        return zstandard.ZstdCompressor(level=3)
    words = zstandard.ZstdCompressionDict(" ".join(template.words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=3, dict_data=words)


def size_reduction(template: Template, words: list[str]) -> tuple[int, float]:
    """Bytes, and share of the compressed size, that the template saves as dictionary for a block of words."""
    block = " ".join(words).encode()
    plain, known = (len(_compressor(t).compress(block)) for t in (None, template))
    return plain - known, 1 - known / plain


def wording_difference(expected: tuple[str, ...], found: list[str]) -> tuple[list[str], list[str], int, int]:
    """Words of a template that are missing from a stretch of text and words added in between, with the stretch's part
    that the notice takes."""
    blocks = difflib.SequenceMatcher(None, expected, found, autojunk=False).get_matching_blocks()[:-1]
    # A few words that stand far from the rest belong to the text around the notice.
    while len(blocks) > 1 and blocks[0].size < blocks[1].b - blocks[0].b - blocks[0].size:
        del blocks[0]
    while len(blocks) > 1 and blocks[-1].size < blocks[-1].b - blocks[-2].b - blocks[-2].size:
        del blocks[-1]
    if not blocks:
        return list(expected), [], 0, 0
    missing, added, at = [], [], (0, blocks[0].b)
    for a, b, size in blocks:
        missing += expected[at[0]:a]
        added += found[at[1]:b]
        at = a + size, b + size
    return missing + list(expected[at[0]:]), added, blocks[0].b, at[1]


def _candidates(words: list[str]) -> Iterator[tuple[Template, int]]:
    """Templates that share a run of words with the text, with the word at which the block would begin."""
    runs, proposed = _runs(), set()
    for i, word in enumerate(words):
        for width, known in runs.get(word, {}).items():
            for t, at in known.get(tuple(words[i:i + width]), ()):
                # Changes shift the beginning by no more than the slack, so near beginnings share one block.
                place = t, (i - at) // (templates()[t].slack + 1)
                if place not in proposed:
                    proposed.add(place)
                    yield templates()[t], i - at


def _confirm(template: Template, begin: int, words: list[str], reduction: float) -> Notice | None:
    n, slack = len(template.words), template.slack
    low = max(0, begin - 2 * slack)
    found = words[low:max(0, begin + n + 2 * slack)]
    if (Counter(template.words) - Counter(found)).total() > slack:
        return None
    missing, added, first, last = wording_difference(template.words, found)
    if len(missing) + len(added) > slack or FAMILY_WORDS & set(added):
        return None
    return Notice(low + first, low + last, template, reduction, missing, added)


def find_notices(text: str) -> list[tuple]:
    """Notices of one text in their order, as the values of ``SCHEMA``; of notices that overlap, the one that agrees in
    most words."""
    starts, ends, words, spelled = array("q"), array("q"), [], {}
    for match in _WORD.finditer(text):
        word = match.group()
        if word not in spelled:
            spelled[word] = _spelling(word)
        starts.append(match.start())
        ends.append(match.end())
        words.append(spelled[word])
    blocks = []
    for template, begin in _candidates(words):
        saved, reduction = size_reduction(template, words[max(0, begin):max(0, begin + len(template.words))])
        # A name is too short to compress much; its exact wording decides.
        if reduction >= LEAST_REDUCTION or template.form == "name":
            blocks.append((saved, reduction, template, begin))
    confirmed: list[Notice] = []
    for _, reduction, template, begin in sorted(blocks, reverse=True):
        size = len(template.words)
        # What has been confirmed already may agree in more words than this block holds.
        if not any(n.first <= begin + size // 2 < n.last and n.agreement >= size for n in confirmed):
            notice = _confirm(template, begin, words, reduction)
            confirmed += [notice] if notice else []
    kept: list[Notice] = []
    for notice in sorted(confirmed, key=lambda n: (-n.agreement, n.first)):
        if not any(n.first < notice.last and notice.first < n.last for n in kept):
            kept.append(notice)
    return [(starts[n.first], n.template.license, n.template.form, n.reduction, len(n.template.words), n.missing, n.added,
             text[starts[n.first]:ends[n.last - 1]]) for n in sorted(kept)]


def scan_licenses(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per licence notice: ``id_column``, ``start`` (code point), ``license``, ``form`` (text, header or name),
    ``reduction`` of the compressed size, ``template_words``, the words ``missing`` and ``added``, and the ``notice``.

    Notices do not overlap: a name inside a header, or a header inside a whole licence, gives no row of its own.
    Texts that are null, empty or without a notice give no row; repeated documents give their notices again.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.fill_null(pc.match_substring_regex(batch.column("body"), CUES), False))
            rows = [(i, *notice) for i, body in enumerate(batch.column("body")) for notice in find_notices(body.as_py())]
            columns = [[r[k] for r in rows] for k in range(9)]
            kinds = [pa.int64(), pa.string(), pa.string(), pa.float64(), pa.int32(), pa.list_(pa.string()),
                     pa.list_(pa.string()), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(columns[0], pa.int64())), *[pa.array(c, k) for c, k in zip(columns[1:], kinds)]],
                names=["id", *[c.split()[0] for c in SCHEMA.split(", ")]])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text).alias("body"))
    return (rows.mapInArrow(scan, f"id {rows.schema['id'].dataType.simpleString()}, {SCHEMA}")
            .withColumnRenamed("id", id_column))


def run_license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice of every document."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
