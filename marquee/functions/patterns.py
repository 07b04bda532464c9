"""Literal text that every match of a regular expression must contain."""

from __future__ import annotations

import re

# Escapes of one character that match no width or an unstated character.
_CLASS_ESCAPES = set("dDsSwWhHvVRXbBAGZz0123456789")
_QUANTIFIER = re.compile(r"(?:([?*+])|\{(\d+)(?:,\d*)?\})[?+]?")
_CHARACTER_CLASS = re.compile(r"\[\^?(?:\\.|[^\]\[\\])(?:\\.|[^\]\[\\])*\]", re.S)


class _Unclear(Exception):
    """The pattern holds a construct that this reader leaves alone (flags, look-around, quoting, nested classes)."""


def _better(old: list[str], new: list[str]) -> list[str]:
    """Of two sets of alternatives, the one whose shortest literal is longer."""
    def rank(literals: list[str]) -> tuple[int, int]:
        return min(map(len, literals), default=0), -len(literals)
    return max(old, new, key=rank)


def _alternatives(pattern: str, at: int, depth: int) -> tuple[list[str], int]:
    """Literals of a group's alternatives from ``at`` on, and where the group ends; one without any empties the set."""
    found, all_known = [], True
    while True:
        literals, at = _sequence(pattern, at, depth)
        all_known = all_known and bool(literals)
        found += literals
        if pattern[at:at + 1] != "|":
            return (found if all_known else []), at
        at += 1


def _sequence(pattern: str, at: int, depth: int) -> tuple[list[str], int]:
    best: list[str] = []
    run = ""
    while at < len(pattern) and pattern[at] not in "|)":
        char, literal, inner = pattern[at], "", []
        at += 1
        if char == "(":
            if pattern.startswith("?:", at):
                at += 2
            elif pattern.startswith("?", at) or depth > 50:
                raise _Unclear
            inner, at = _alternatives(pattern, at, depth + 1)
            if pattern[at:at + 1] != ")":
                raise _Unclear
            at += 1
        elif char == "[":
            cell = _CHARACTER_CLASS.match(pattern, at - 1)
            if not cell:
                raise _Unclear
            at = cell.end()
        elif char == "\\":
            escaped = pattern[at:at + 1]
            at += 1
            if escaped and not escaped.isalnum():
                literal = escaped
            elif escaped not in _CLASS_ESCAPES or not escaped:
                raise _Unclear
        elif char in "?*+{":
            raise _Unclear
        elif char not in ".^$":
            literal = char
        times = _QUANTIFIER.match(pattern, at)
        if times:
            at = times.end()
            if times[1] in ("?", "*") or times[2] and int(times[2]) == 0:
                literal, inner = "", []
        run += literal
        if times or not literal:
            best, run = _better(best, [run]), ""
            best = _better(best, inner)
    return _better(best, [run] if run else []), at


def required_literals(pattern: str) -> list[str]:
    """Literals of which every match of ``pattern`` (Java syntax, case-sensitive) contains at least one.

    Empty when any text could match or the pattern uses constructs that are not read here.
    ``Jo(hn|an) S.*`` gives ``hn`` and ``an`` or a longer single literal where there is one.
    """
    try:
        literals, end = _alternatives(pattern, 0, 0)
    except _Unclear:
        return []
    return sorted(set(literals)) if end == len(pattern) and all(literals) else []
