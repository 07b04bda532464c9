import random

import pytest

from marquee.llm import licenses


def found(text):
    return [(n[1], n[2]) for n in licenses.find_notices(text)]


def whole(name):
    return licenses.resources.files("marquee.llm").joinpath("license_texts", f"{name}.txt").read_text("utf-8")


def test_notices_are_found_and_compared(make):
    """Texts made up around published notices, one of them reworded and one only similar."""
    mit, gpl = whole("MIT"), licenses.HEADERS["GPL-2.0-or-later"]
    rows = [(1, "Some prose.\nReleased under the MIT License.\nMore prose here."), (2, f"x\n# {mit.replace(' free of charge,', '')}\nend"),
            (3, "This licence was revoked by the permission office."), (4, None), (5, ""),
            (6, "a b. Licensed under CC BY-NC 4.0.\n" + "word " * 50000 + "\n" + licenses.HEADERS["Apache-2.0"] + "\n http"),
            (7, gpl.replace(" ", "\n * ")), (1, "Released under the MIT License.")]
    got = licenses.scan_licenses(make([(*r, 1) for r in rows], "doc_id long, text string, license int")).collect()
    assert sorted((r["doc_id"], r["license"], r["form"], tuple(r["missing"]), tuple(r["added"])) for r in got) == [
        (1, "MIT", "name", (), ()), (1, "MIT", "name", (), ()), (2, "MIT", "text", ("free", "of", "charge"), ()),
        (6, "Apache-2.0", "header", (), ()), (6, "CC-BY-NC-4.0", "name", (), ()), (7, "GPL-2.0-or-later", "header", (), ())]
    assert all(any(i == r["doc_id"] and (t or "")[r["start"]:].startswith(r["notice"]) for i, t in rows) for r in got)


@pytest.mark.parametrize("text, expected", [
    ("Licensed under the MIT License.", ["MIT"]),
    ("The project is released under the MIT licence and nothing else.", ["MIT"]),
    ("Released under the MIT License. Licensed under the Apache License, Version 2.0.", ["MIT", "Apache-2.0"]),
    ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
    ("GPLv2 or LGPL 2.1, see the GNU Affero General Public License v3", ["GPL-2.0", "LGPL-2.1", "AGPL-3.0"]),
    ("Under a Creative Commons Attribution-ShareAlike 4.0 International License", ["CC-BY-SA-4.0"]),
    ("// SPDX-License-Identifier: LGPL-3.0-or-later", ["LGPL-3.0-or-later"]),
    ("A licence to kill; permission granted to the Apache helicopter.", []),
])
def test_mentions_by_name_and_version(text, expected):
    assert [license_id for license_id, _ in found(text)] == expected


def test_every_template_is_found_inside_prose():
    for template in licenses.templates():
        assert found(f"as they say {' '.join(template.words)} and so on") == [(template.license, template.form)]


@pytest.mark.parametrize("seed", range(8))
def test_changes_up_to_the_slack_never_hide_a_notice(seed):
    """Headers and short licences with made-up words put in and others left out, wherever they fall."""
    rng = random.Random(seed)
    for template in licenses.templates():
        if template.form != "name" and len(template.words) < 300:
            words = list(template.words)
            changes = rng.randint(0, template.slack)
            # Words that tell related licences apart stay.
            places = [i for i in range(1, len(words) - 1) if not words[i][0].isdigit() and words[i] not in licenses.FAMILY_WORDS]
            for at in sorted(rng.sample(places, changes), reverse=True):
                words[at:at + 1] = [] if rng.random() < 0.5 else [words[at], "zebra"]
            got = licenses.find_notices("before " + " ".join(words) + " after")
            best = max(got, key=lambda n: n[4])
            assert best[1] == template.license and len(best[5]) + len(best[6]) <= template.slack


def test_whole_licenses_of_one_family_are_told_apart():
    for name in ("BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1"):
        assert found("Title\n\n" + whole(name).upper() + "\nend") == [(name, "text")]


def test_empty_table(make):
    assert licenses.scan_licenses(make([], "doc_id long, text string")).count() == 0
