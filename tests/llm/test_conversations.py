import hashlib
import random
from functools import lru_cache

from marquee.llm import conversations

SPACE = " \t\n\x0b\f\r"


def cheapest(turns):
    """Least (cost, edit letters) over all lengths of the role pattern; turns are (role initial, must go, truncated)."""
    best = None
    for length in [n for n in range(len(turns) + 3) if n != 1]:
        pattern = "s" * (length % 2) + "ua" * (length // 2)

        @lru_cache(None)
        def go(i, j):
            if i == len(turns) and j == length:
                return 0, ""
            options = [(1 << 30, "")]
            if i < len(turns):
                role, must_go, truncated = turns[i]
                cost, rest = go(i + 1, j)
                options.append((cost + 2, "D" + rest))
                if j < length and not must_go and (role == pattern[j] or pattern[j] != "s"):
                    cost, rest = go(i + 1, j + 1)
                    same = role == pattern[j]
                    options.append((cost + 5 * truncated + (not same), "RK"[same] + rest))
            if j < length and pattern[j] != "s":
                cost, rest = go(i, j + 1)
                options.append((cost + 5, "I" + rest))
            return min(options)

        best = min(best or go(0, 0), go(0, 0))
    return best


def expected(rows):
    """Report of one conversation, turn by turn; ``rows`` are (turn, role, text) in order."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    seen, coded, counts = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        last = text.rstrip(SPACE)[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        coded.append((role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    cost, audit = cheapest(coded)
    length, at, out = len(audit) - audit.count("D"), 0, []
    pattern = ["system"] * (length % 2) + ["user", "assistant"] * (length // 2)
    for edit in audit:
        role, text = ("", "") if edit == "I" else rows[at][1:]
        at += edit != "I"
        if edit != "D":
            out.append(f"{role if edit == 'K' else pattern[len(out)]}:{text}")
    numbers = {t for t, _, _ in rows if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, **counts,
            "illegal": sum(p not in ("su", "ua", "au") for p in pairs), "cost": cost, "audit": audit,
            "repaired_sha256": hashlib.sha256("\n".join(out).encode()).hexdigest()}


def test_repairs_equal_a_search_over_all_edits(make):
    # Made-up turns with odd roles, white space, repeated rows and nulls.
    rng = random.Random(5)
    convs = {}
    for conv in [*range(150), None]:
        numbers = sorted(rng.sample(range(12), rng.randrange(1, 9)))
        rows = [(t, rng.choice(["user", "assistant", "user", "assistant", "system", "User", "tool", None, ""]),
                 rng.choice(["Yes.", "No!", "Why? \n", "cut off", "", " \t", None, "é.", "x" * 5000 + "."])) for t in numbers]
        convs[conv] = [(None, *rows[0][1:]), *rows[1:]] if rng.random() < 0.2 else rows
    shuffled = [(c, *r, "other") for c, rows in convs.items() for r in rows]
    rng.shuffle(shuffled)
    turns = make(shuffled, "conv_id long, turn long, role string, text string, audit string")
    got = {r["conv_id"]: r.asDict() for r in conversations.repair_report(turns).collect()}
    assert set(got) == set(convs)
    for conv, rows in convs.items():
        assert got[conv] == {"conv_id": conv, **expected(rows)}, rows


def test_long_conversations_are_aligned_in_blocks(monkeypatch):
    rng = random.Random(7)
    cases = [bytes(rng.choice([0, 1, 0, 1, 2, 3]) + rng.choice([0, 0, 0, 4, 8, 12]) for _ in range(rng.randrange(16)))
             for _ in range(300)]
    whole = [conversations._align(c) for c in cases]
    monkeypatch.setattr(conversations, "_CELLS", 1)
    assert [conversations._align(c) for c in cases] == whole
    for codes, found in zip(cases, whole):
        assert found == cheapest([("uas-"[c & 3], c & 12 in (4, 8), c & 12 == 12) for c in codes])


def test_a_conversation_longer_than_a_batch(spark, make):
    # Made-up turns; the fifth from the end is missing.
    rows = [(1, t, ["user", "assistant"][t % 2], f"Turn {t}.") for t in range(2000) if t != 1995]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "300")
    try:
        row = conversations.repair_report(make(rows, "conv_id int, turn int, role string, text string")).first()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert (row["gaps"], row["illegal"], row["cost"], row["audit"].count("D")) == (1, 1, 2, 1)
    assert len(row["audit"]) == 1999 and row["audit"].strip("K") == "D"


def test_no_turns(make):
    assert conversations.repair_report(make([], "conv_id long, turn long, role string, text string")).count() == 0
