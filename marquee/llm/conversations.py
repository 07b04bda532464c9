"""Repair the turn structure of conversations with the cheapest edits.

A well-formed conversation is an optional system turn followed by one or more user-assistant pairs, or
nothing at all.  Turns are aligned to every feasible length of that pattern with an edit-distance
matrix; among the cheapest alignments the one whose edit letters come first in ASCII order wins.

Prices: keeping a turn is free, giving it the role user or assistant costs 1, deleting it 2, inserting an
empty turn 5.  Blank and repeated turns must go; a truncated turn that stays costs 5 more.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import ensure_checkpoint_dir

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
WHITE_SPACE = " \t\n\x0b\f\r"

# The code of a turn adds up its role, its fault, and whether it may not follow the turn before it.
_USER, _ASSISTANT, _SYSTEM, _OTHER = range(4)
_BLANK, _DUPLICATE, _CUT = 4, 8, 12
_FAULTS, _MISPLACED = 12, 16

_FAR = 1 << 30
# Matrix cells held at once; the matrix of a longer conversation is worked out twice, in blocks of rows.
_CELLS = 1 << 21


def _greedy_cost(roles: np.ndarray, faulty: np.ndarray) -> int:
    """Cost of a repair that only deletes turns, all faulty ones included: an upper bound for the cheapest one."""
    kept, last = 0, None
    for role, bad in zip(roles.tolist(), faulty.tolist()):
        fits = role == _ASSISTANT if last == _USER else role == _USER or (last is None and role == _SYSTEM)
        if fits and not bad:
            kept, last = kept + 1, role
    if last == _USER:
        kept -= 1
    if kept == 1:
        kept = 0
    return DELETE * (len(roles) - kept)


class _Matrix:
    """Costs of aligning the last turns to the last ``m`` places of the pattern ...user, assistant.

    All lengths share one matrix, since the pattern of one length ends like that of every greater one.
    Row ``i`` holds the turns from ``i`` on; column ``x`` stands for ``m = n - i - offset[x]``, and only
    offsets that the upper bound allows are kept.  ``pairs`` needs no more system turn, ``opening`` still
    has to keep one first.
    """

    def __init__(self, roles: np.ndarray, must_go: np.ndarray, cut: np.ndarray, bound: int) -> None:
        self.roles, self.must_go, self.extra = roles, must_go, np.where(cut, TRUNCATED, 0)
        self.n = len(roles)
        self.offset = np.arange(-(bound // INSERT) - 1, bound // DELETE + 2)
        self.step = max(isqrt(self.n), _CELLS // len(self.offset)) + 1
        row = self._last()
        self.marks = {self.n: row}
        for i in range(self.n - 1, -1, -1):
            row = self._before(i, row)
            if i % self.step == 0:
                self.marks[i] = row
        self.block: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _last(self) -> tuple[np.ndarray, np.ndarray]:
        places = -self.offset
        return np.where(places >= 0, INSERT * places, _FAR), np.full(len(places), _FAR)

    def places(self, i: int) -> np.ndarray:
        """Places of the pattern that each column of row ``i`` still has to fill."""
        return self.n - i - self.offset

    def keep_costs(self, i: int) -> np.ndarray:
        """Cost per column of using turn ``i`` for the next place: as it is, or with another role."""
        target = np.where(self.places(i) % 2 == 0, _USER, _ASSISTANT)
        return np.where(target == self.roles[i], 0, REROLE) + self.extra[i]

    def _before(self, i: int, after: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        pairs, opening = np.full(len(self.offset), _FAR), np.full(len(self.offset), _FAR)
        pairs[1:], opening[1:] = after[0][:-1] + DELETE, after[1][:-1] + DELETE
        if not self.must_go[i]:
            pairs = np.where(self.places(i) > 0, np.minimum(pairs, after[0] + self.keep_costs(i)), pairs)
            if self.roles[i] == _SYSTEM:
                opening[1:] = np.minimum(opening[1:], after[0][:-1] + self.extra[i])
        pairs[self.places(i) < 0] = _FAR
        # Inserting a turn leads to the next column: a running minimum from the right.
        slope = INSERT * self.offset
        pairs = np.minimum.accumulate((pairs + slope)[::-1])[::-1] - slope
        pairs[self.places(i) < 0] = _FAR
        return np.minimum(pairs, _FAR), np.minimum(opening, _FAR)

    def row(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        if i in self.marks:
            return self.marks[i]
        if i not in self.block:
            self.block = {}
            end = min(-(-i // self.step) * self.step, self.n)
            row = self.marks[end]
            for j in range(end - 1, i - 1, -1):
                row = self.block[j] = self._before(j, row)
        return self.block[i]


def _first_audit(matrix: _Matrix, pairs: np.ndarray, opening: np.ndarray) -> str:
    """Follow all cheapest alignments at once and keep those with the least edit letter at each step."""
    audit, i, n = [], 0, matrix.n
    while not (i == n and (matrix.places(i)[pairs] == 0).any()):
        row = matrix.row(i)
        here, first = row[0][pairs], row[1][opening]
        if i < n:
            after = matrix.row(i + 1)
            deleted = pairs[(pairs > 0) & (here == after[0][pairs - 1] + DELETE)]
            undone = opening[first == after[1][opening - 1] + DELETE]
            if len(deleted) or len(undone):
                audit.append("D")
                pairs, opening, i = deleted - 1, undone - 1, i + 1
                continue
        open_places = matrix.places(i)[pairs] > 0
        right = np.minimum(pairs + 1, len(matrix.offset) - 1)
        inserted = pairs[open_places & (right > pairs) & (here == row[0][right] + INSERT)]
        if len(inserted):
            audit.append("I")
            pairs, opening = inserted + 1, opening[:0]
            continue
        cost = matrix.keep_costs(i)[pairs]
        used = open_places & (here == after[0][pairs] + cost)
        kept = pairs[used & (cost == matrix.extra[i])]
        began = opening[first == after[0][opening - 1] + matrix.extra[i]] if matrix.roles[i] == _SYSTEM else opening[:0]
        if len(kept) or len(began):
            audit.append("K")
            pairs = np.union1d(kept, began - 1)
        else:
            audit.append("R")
            pairs = pairs[used]
        opening, i = opening[:0], i + 1
    return "".join(audit)


def _align(codes: bytes) -> tuple[int, str]:
    """Cost and edit letters of the cheapest repair of a conversation given as one code per turn."""
    turns = np.frombuffer(codes, dtype=np.uint8)
    fault = turns & _FAULTS
    must_go = (fault == _BLANK) | (fault == _DUPLICATE)
    matrix = _Matrix(turns & 3, must_go, fault == _CUT, _greedy_cost(turns & 3, fault > 0))
    pairs, opening = matrix.row(0)
    places = matrix.places(0)
    pairs = np.where((places >= 0) & (places % 2 == 0), pairs, _FAR)
    opening = np.where((places >= 2) & (places % 2 == 0), opening, _FAR)
    cost = int(min(pairs.min(), opening.min()))
    return cost, _first_audit(matrix, np.flatnonzero(pairs == cost), np.flatnonzero(opening == cost))


@lru_cache(maxsize=1 << 16)
def _judge_short(codes: bytes) -> tuple[int, int, int, int, int, str]:
    return _judge(codes)


def _judge(codes: bytes) -> tuple[int, int, int, int, int, str]:
    turns = np.frombuffer(codes, dtype=np.uint8)
    faults = np.bincount((turns & _FAULTS) >> 2, minlength=4).tolist()
    return *faults[1:], int((turns & _MISPLACED > 0).sum()), *_align(codes)


def _plain(turns: DataFrame) -> DataFrame:
    """The turns with nulls as one space and a digest of role and text, by which equal turns are found."""
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    return rows.withColumn("digest", F.md5(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text")))


def _coded(turns: DataFrame) -> DataFrame:
    """One narrow row per turn, those of a conversation together and in order: everything but the text."""
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    rows = _plain(turns).select("conv_id", "turn", "role", "digest", last.alias("last")).repartition("conv_id")
    rows = rows.withColumn("copy", F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy("turn")))
    order = ["turn", "role", "digest", "copy"]
    line = Window.partitionBy("conv_id").orderBy(*order)
    initial = F.left("role", F.lit(1))
    fault = (F.when(F.col("last") == "", _BLANK).when(F.col("copy") > 1, _DUPLICATE)
             .when(F.col("last").isin(".", "!", "?"), 0).otherwise(_CUT))
    role = F.when(initial == "u", _USER).when(initial == "a", _ASSISTANT).when(initial == "s", _SYSTEM).otherwise(_OTHER)
    pair, earlier = F.concat(F.lag(initial).over(line), initial), F.lag("turn").over(line)
    misplaced = F.when(~pair.isin("su", "ua", "au"), _MISPLACED).otherwise(0)
    gap = F.when(F.col("turn") > earlier, F.col("turn") - earlier - 1).otherwise(F.lit(0).cast("long"))
    return (rows.select("conv_id", (F.row_number().over(line) == 1).alias("opens"),
                        (role + fault + misplaced).cast("tinyint").alias("code"), gap.alias("gap"), *order)
            .sortWithinPartitions("conv_id", *order).select("conv_id", "opens", "code", "gap"))


_FACTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids: list = []
    parts: list[bytes] = []
    gap, kind = 0, pa.null()

    def finished(done: list[tuple[object, bytes, int]]) -> pa.RecordBatch:
        rows = [(i, g, *(_judge_short(c) if len(c) <= 64 else _judge(c))) for i, c, g in done]
        columns = list(zip(*rows)) if rows else [()] * 8
        arrays = [pa.array(columns[0], kind), *[pa.array(c, pa.int64()) for c in columns[1:7]], pa.array(columns[7], pa.string())]
        return pa.RecordBatch.from_arrays(arrays, names=["conv_id", *_FACTS, "audit"])

    for batch in batches:
        kind = batch.schema.field("conv_id").type
        starts = np.flatnonzero(batch.column("opens").to_numpy(zero_copy_only=False))
        codes = batch.column("code").to_numpy().view(np.uint8).tobytes()
        gaps = np.concatenate([[0], np.cumsum(batch.column("gap").to_numpy())]).tolist()
        edges, done = [*starts.tolist(), len(codes)], []
        if parts:
            parts.append(codes[:edges[0]])
            gap += gaps[edges[0]]
        for conv, a, b in zip(batch.column("conv_id").take(pa.array(starts)).to_pylist(), edges, edges[1:]):
            if parts:
                done.append((*ids, b"".join(parts), gap))
            ids, parts, gap = [conv], [codes[a:b]], gaps[b] - gaps[a]
        yield finished(done)
    if parts:
        yield finished([(*ids, b"".join(parts), gap)])


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns one row per ``conv_id`` (null is one conversation): ``gaps`` (turn numbers missing between the
    first and the last), ``blank``, ``duplicate`` (role and text seen earlier) and ``truncated`` turns, each
    turn counted under the first of these that holds, ``illegal`` neighbours (role initials other than su, ua
    and au), the ``cost`` of the cheapest repair and its ``audit``: one letter per edit, K keep, R new role,
    D delete, I insert.

    Turns are taken by number, unnumbered ones first; equal numbers by role, then by a digest of the text.
    Null roles and texts count as one space.  Other columns are ignored; no turns give no rows.  A task holds
    one byte per turn of a conversation, never its texts; time grows with the square of its turns.
    """
    conv = turns.schema["conv_id"].dataType.simpleString()
    return _coded(turns).mapInArrow(_audit_batches, f"conv_id {conv}, {', '.join(f'{c} bigint' for c in _FACTS)}, audit string")


class _Repair:
    """Applies the edits of one conversation to its turns as they stream by."""

    def __init__(self, conv: object = None, audit: str = "") -> None:
        self.conv, self.audit, self.at, self.place = conv, audit, 0, 0
        self.odd = (len(audit) - audit.count("D")) % 2

    def _put(self, out: list[tuple], role: str | None, text: str) -> None:
        wanted = "user" if self.place % 2 == self.odd else "assistant"
        out.append((self.conv, self.place, role or wanted, text))
        self.place += 1

    def insert(self, out: list[tuple]) -> None:
        while self.audit[self.at:self.at + 1] == "I":
            self._put(out, None, "")
            self.at += 1

    def turn(self, out: list[tuple], role: str, text: str) -> None:
        self.insert(out)
        edit = self.audit[self.at]
        if edit != "D":
            self._put(out, role if edit == "K" else None, text)
        self.at += 1


def _repair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    repair, kind = _Repair(), pa.null()

    def rows(out: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*out)) if out else [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [kind, pa.int64(), pa.string(), pa.string()])],
                                          names=["conv_id", "place", "role", "text"])

    for batch in batches:
        kind, out = batch.schema.field("conv_id").type, []
        for conv, audit, role, text in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text")]):
            if audit is None:
                repair.turn(out, role, text)
            else:
                repair.insert(out)
                repair = _Repair(conv, audit)
        yield rows(out)
    out = []
    repair.insert(out)
    yield rows(out)


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of every conversation after the edits that ``audit_conversations`` chose for it.

    Returns ``conv_id``, ``place`` (from 0), ``role`` and ``text``; the turns of a conversation lie together
    and in order.  Conversations of which nothing is left give no rows.
    """
    body = _plain(turns).withColumn("audit", F.lit(None).cast("string"))
    heads = audits.select("conv_id", "audit")
    return (body.unionByName(heads, allowMissingColumns=True).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.isnull("audit"), "turn", "role", "digest")
            .select("conv_id", "audit", "role", "text")
            .mapInArrow(_repair_batches, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, place bigint, role string, text string"))


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, state, kind = None, None, pa.null()

    def rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], kind), pa.array([d for _, d in done], pa.string())],
                                          names=["conv_id", "sha256"])

    for batch in batches:
        kind, done = batch.schema.field("conv_id").type, []
        for row_conv, place, role, text in zip(*[c.to_pylist() for c in batch.columns]):
            line = f"{role}:{text}".encode()
            if place == 0:
                if state:
                    done.append((conv, state.hexdigest()))
                conv, state = row_conv, hashlib.sha256(line)
            else:
                state.update(b"\n" + line)
        yield rows(done)
    if state:
        yield rows([(conv, state.hexdigest())])


def repair_report(turns: DataFrame) -> DataFrame:
    """``audit_conversations`` with ``repaired_sha256``: the SHA-256 of each repaired conversation.

    The digest covers ``role:text`` of the repaired turns, joined by line feeds; of an empty conversation it
    is that of no bytes.  Texts are hashed as they stream by, so a task never holds a whole conversation.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    audits = audit_conversations(turns).checkpoint()
    conv = turns.schema["conv_id"].dataType.simpleString()
    digests = repaired_turns(turns, audits).mapInArrow(_digest_batches, f"conv_id {conv}, sha256 string")
    digests = digests.withColumnRenamed("conv_id", "digest_of")
    return (audits.join(digests, F.col("conv_id").eqNullSafe(F.col("digest_of")), "left")
            .select("conv_id", *_FACTS, "audit", F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
