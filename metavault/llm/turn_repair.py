"""Repair conversations so that user and assistant take turns, at the least cost, and say what was done.

A sound conversation is empty or has an optional system turn, then user and
assistant in turn, ending with the assistant.  Each conversation is aligned with
the sound ones of every length by an edit distance: a turn can stay (K), get
another role (R) or go (D), and an empty turn can be inserted (I).

The alignment needs a letter or two for each turn, so it runs on narrow rows.
Texts are only read by the second pass, in which each conversation's edits stand
before its turns.  Neither pass holds the texts of a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from metavault.llm.tables import extended

KEEP_TRUNCATED, REROLE, DELETE, INSERT = 1, 2, 3, 2

#: What counts as blank, and how a finished text ends.
BLANKS = " \t\n\x0b\x0c\r"
ENDS = ".!?"

#: Initials by distance from the end of a sound conversation: the assistant speaks last.
INITIALS = "ua"
ROLES = {"u": "user", "a": "assistant"}

FIELDS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
REPORT = ", ".join(f"{name} {'string' if name == 'audit' else 'long'}" for name in FIELDS)


def _after(turns: str) -> list[dict[int, int]]:
    """For each turn, the cost of aligning it and all later ones with the last r initials of a sound conversation, by r.

    Any sound conversation can be made longer or shorter by two turns, so a
    length dearer than the cheapest one of its parity so far can't be part of a
    best alignment and is cut off.  The table stays as narrow as the choice
    between equally cheap lengths, however long the conversation is.
    """
    rows = [{0: 0, 1: INSERT, 2: 2 * INSERT}]
    for turn in reversed(turns):
        now: dict[int, int] = {}
        for r, cost in rows[-1].items():
            now[r] = min(now.get(r, cost + DELETE), cost + DELETE)
            if turn != "x":
                step = cost + KEEP_TRUNCATED * turn.isupper() + REROLE * (turn.lower() != INITIALS[(r + 1) % 2])
                now[r + 1] = min(now.get(r + 1, step), step)
        for r in sorted({*now, *(r + 1 for r in now)}):
            if r and r - 1 in now:
                now[r] = min(now.get(r, now[r - 1] + INSERT), now[r - 1] + INSERT)
        least = [min((c for r, c in now.items() if r and r % 2 == odd), default=0) for odd in (0, 1)]
        rows.append({r: c for r, c in now.items() if not r or c == least[r % 2]})
    return rows[::-1]


def _backtrace(turns: str, rows: list[dict[int, int]], i: int, r: int) -> str:
    """The first in ASCII order of the cheapest edits from turn i on that leave r turns."""
    audit = []
    while i < len(turns) or r:
        cost = rows[i][r]
        if i < len(turns) and rows[i + 1].get(r, cost) + DELETE == cost:
            audit.append("D")
            i += 1
        elif r and rows[i].get(r - 1, cost) + INSERT == cost:
            audit.append("I")
            r -= 1
        else:
            audit.append("K" if turns[i].lower() == INITIALS[r % 2] else "R")
            i, r = i + 1, r - 1
    return "".join(audit)


@lru_cache(maxsize=1 << 14)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits that make a conversation sound; of equally cheap ones, the first in ASCII order.

    A turn is a letter: u, a or s for its role's initial, o for another one,
    upper case if its text breaks off, and x if it has to go.
    """
    rows = _after(turns)
    ways = [(DELETE * len(turns), -1, 0)] + [(cost, -1, r) for r, cost in rows[0].items() if r and r % 2 == 0]
    for i, turn in enumerate(turns):
        if turn in "sS":
            first = DELETE * i + KEEP_TRUNCATED * (turn == "S")
            ways += [(first + cost, i, r) for r, cost in rows[i + 1].items() if r and r % 2 == 0]
    least = min(cost for cost, *_ in ways)
    best = [("D" * i + "K" if i >= 0 else "") + _backtrace(turns, rows, i + 1, r) for cost, i, r in ways if cost == least]
    return least, min(best)


def _marked(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    return turns.select("conv_id", F.lit(True).alias("is_turn"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
                        F.unhex(F.md5(F.concat(F.length(role), F.lit(":"), role, text))).alias("digest"))


def _in_order(rows: DataFrame) -> DataFrame:
    """Each conversation's rows in one partition: first what is no turn, then by turn, role and content."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", "role", "digest")


def _report(state: dict) -> tuple:
    numbers, turns = state["numbers"], "".join(state["turns"])
    gaps = numbers[-1] - numbers[0] + 1 - state["distinct"] if numbers else 0
    cost, audit = cheapest_edits(turns)
    return gaps, state["blank"], state["duplicate"], sum(t.isupper() for t in turns), state["illegal"], cost, audit


def _audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    state, current = None, None
    for batch in batches:
        done = []
        for conv, is_turn, turn, role, digest, last in zip(*(c.to_pylist() for c in batch.columns)):
            if state is None or conv != current:
                if state is not None:
                    done.append((current, *_report(state)))
                current, state = conv, {"numbers": [], "distinct": 0, "turns": [], "seen": set(), "before": None, "blank": 0, "duplicate": 0, "illegal": 0}
            if not is_turn:
                continue
            if turn is not None and (not state["numbers"] or turn != state["numbers"][-1]):
                state["numbers"] = [*state["numbers"][:1], turn]
                state["distinct"] += 1
            initial = role[:1]
            state["illegal"] += state["before"] is not None and state["before"] + initial not in ("su", "ua", "au")
            state["before"] = initial
            letter = initial if initial in ("s", "u", "a") else "o"
            if not last:
                state["blank"] += 1
                letter = "x"
            elif digest in state["seen"]:
                state["duplicate"] += 1
                letter = "x"
            elif last not in ENDS:
                letter = letter.upper()
            state["seen"].add(digest)
            state["turns"].append(letter)
        yield _batch(done, batch.schema.field("conv_id").type)
    if state is not None:
        yield _batch([(current, *_report(state))], batch.schema.field("conv_id").type)


def _batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[] for _ in range(len(FIELDS) + 1)]
    types = [id_type, *(pa.string() if name == "audit" else pa.int64() for name in FIELDS)]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["conv_id", *FIELDS])


def audit_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Return per conversation its faults and the initials of the cheapest repair.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  A
    null role or text counts as one blank.  Turns are taken by number, those
    without one first, and equal numbers by role and content.  A turn's first
    fault counts: blank, duplicate (role and text stood earlier) or truncated
    (no full stop, exclamation or question mark at the end).  ``gaps`` are
    missing numbers, ``illegal`` neighbours that can't follow each other.
    Conversations of the table ``conversations`` (conv_id) that have no turns
    get a row of zeros.
    """
    last = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    rows = _marked(turns).select("conv_id", "is_turn", "turn", "role", "digest", last.alias("last"))
    if conversations is not None:
        more = conversations.select("conv_id").distinct()
        rows = rows.union(more.select("conv_id", F.lit(False), *(F.lit(None).cast(rows.schema[c].dataType) for c in rows.columns[2:])))
    return _in_order(rows).mapInArrow(_audited, extended(turns.select("conv_id").schema, REPORT))


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Reports as they come, each followed by the (role, text) of its repaired turns."""
    audit, at, left = "", 0, 0

    def inserted() -> Iterator[tuple]:
        nonlocal at, left
        while at < len(audit) and audit[at] == "I":
            yield None, (ROLES[INITIALS[left % 2]], "")
            at, left = at + 1, left - 1

    for batch in batches:
        for conv, role, text, report in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "report"))):
            if report is not None:
                audit, at = report["audit"], 0
                left = len(audit) - audit.count("D")
                yield (conv, *report.values()), None
            else:
                edit, at = audit[at], at + 1
                if edit != "D":
                    yield None, (ROLES[INITIALS[left % 2]] if edit == "R" else role, text)
                    left -= 1
            yield from inserted()


def _beside_reports(turns: DataFrame, reports: DataFrame) -> DataFrame:
    report = F.struct(*FIELDS)
    rows = _marked(turns)
    heads = reports.select("conv_id", F.lit(False).alias("is_turn"), report.alias("report"))
    return _in_order(heads.unionByName(rows, allowMissingColumns=True)).select("conv_id", "role", "text", "report")


def repaired_turns(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """The turns (conv_id, turn from 0, role, text) that the repairs in ``reports`` leave, inserted ones with empty text."""
    id_type = to_arrow_type(turns.schema["conv_id"].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, number, rows = None, 0, []

        def full() -> pa.RecordBatch:
            conv, *more = zip(*rows)
            return pa.record_batch([pa.array(conv, id_type), *map(pa.array, more)], ["conv_id", "turn", "role", "text"])

        for report, turn in _repaired(batches):
            if report is not None:
                conv, number = report[0], 0
                continue
            rows.append((conv, number, *turn))
            number += 1
            if len(rows) == 2000:
                yield full()
                rows = []
        if rows:
            yield full()

    return _beside_reports(turns, reports).mapInArrow(run, extended(turns.select("conv_id").schema, "turn long, role string, text string"))


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The rows of :func:`audit_conversations` with the SHA-256 of the repaired ``role:text`` lines."""
    id_type = to_arrow_type(turns.schema["conv_id"].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report, digest, between, rows = None, None, b"", []
        for head, turn in _repaired(batches):
            if turn is not None:
                digest.update(between + f"{turn[0]}:{turn[1]}".encode())
                between = b"\n"
                continue
            if report is not None:
                rows.append((*report, digest.hexdigest()))
            report, digest, between = head, hashlib.sha256(), b""
            if len(rows) == 2000:
                yield table(rows)
                rows = []
        if report is not None:
            yield table([*rows, (*report, digest.hexdigest())])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        conv, *more = zip(*rows)
        return pa.record_batch([pa.array(conv, id_type), *map(pa.array, more)], ["conv_id", *FIELDS, "repaired_sha256"])

    schema = extended(turns.select("conv_id").schema, REPORT + ", repaired_sha256 string")
    return _beside_reports(turns, audit_conversations(turns, conversations)).mapInArrow(run, schema)
