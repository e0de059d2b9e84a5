"""Cheapest repairs of conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation alternates between user and assistant, starts with the user (after a
system turn, if any) and ends with the assistant, or is empty. The cheapest edits follow from
a dynamic program over the rows with four states: nothing yet, and after a system, user or
assistant turn. Costs to the end are computed backward and kept only at checkpoints, about the
square root of the rows apart; walking forward, each block's costs are computed again from the
checkpoint behind it, and of the edits that keep the least cost the first in ASCII order is
taken. Only differences between the four costs matter and few exist, so steps are remembered.

Of a row the program needs one byte, its role and fault. Texts are read once more to write the
repaired conversation, one row at a time.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.llm.common import share_package, store

DELETE, INSERT, REROLE, CUT_OFF = 4, 3, 3, 3
FAULTS = FINE, BLANK, DUPLICATE, TRUNCATED = range(4)
START, SYSTEM, USER, ASSISTANT = range(4)
# From each state, the role of an inserted or corrected turn.
NEXT = (USER, USER, ASSISTANT, USER)
INITIALS = "sua"
# Costs of ending in each state: what is missing has to be inserted.
AT_END = (0, 2 * INSERT, INSERT, 0)
REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
TURN = "conv_id long, place long, role string, text string"
NO_TURNS = hashlib.sha256(b"").hexdigest()


def _kept(state: int, role: int) -> bool:
    """Whether a turn of this role may follow."""
    return role == NEXT[state] or (role == SYSTEM and state == START)


@lru_cache(maxsize=None)
def _before(after: tuple[int, ...], row: int) -> tuple[tuple[int, ...], int]:
    """Costs from before a row, given those from after it: above the least one, and that one."""
    role, fault = row // 4, row % 4
    costs = []
    for state in range(4):
        cost = DELETE + after[state]
        if fault in (FINE, TRUNCATED):
            extra = CUT_OFF * (fault == TRUNCATED)
            cost = min(cost, REROLE + extra + after[NEXT[state]])
            if _kept(state, role):
                cost = min(cost, extra + after[role])
        costs.append(cost)
    for _ in range(2):  # an insertion leads to another state, from where one more may help
        costs = [min(c, INSERT + costs[NEXT[state]]) for state, c in enumerate(costs)]
    return tuple(c - min(costs) for c in costs), min(costs)


@lru_cache(maxsize=None)
def _edits(after: tuple[int, ...], row: int, state: int) -> tuple[str, int]:
    """The ASCII-least edits up to and with a row that keep the least cost, and the state they lead to."""
    before, least = _before(after, row)
    role, fault, edits = row // 4, row % 4, ""
    while True:
        cost, extra = before[state] + least, CUT_OFF * (fault == TRUNCATED)
        if cost == DELETE + after[state]:
            return edits + "D", state
        if cost == INSERT + before[NEXT[state]] + least:
            edits, state = edits + "I", NEXT[state]
        elif _kept(state, role) and cost == extra + after[role]:
            return edits + "K", role
        else:
            return edits + "R", NEXT[state]


def cheapest_edits(rows: bytes) -> tuple[int, str]:
    """The least cost of a conversation's repair and its edits: Delete, Insert, Keep and Rerole by their initials.

    A row's byte is four times its role (``SYSTEM``, ``USER``, ``ASSISTANT``; others 0) plus its fault.
    """
    block, costs, total = isqrt(len(rows)) or 1, AT_END, 0
    checkpoints = [costs]
    for at in range(len(rows) - 1, -1, -1):
        costs, least = _before(costs, rows[at])
        total += least
        if at % block == 0:
            checkpoints.append(costs)
    total += costs[START]
    checkpoints.pop()
    state, edits = START, []
    for first in range(0, len(rows), block):
        part = rows[first:first + block]
        behind = [checkpoints.pop()]
        for row in reversed(part[1:]):
            behind.append(_before(behind[-1], row)[0])
        for row, after in zip(part, reversed(behind)):
            made, state = _edits(after, row, state)
            edits.append(made)
    edits.append("I" * (AT_END[state] // INSERT))
    return total, "".join(edits)


def _judge(batches):
    """A report per conversation, from its rows in order; the first row only names the conversation."""
    last, rows, seen, first_turn, last_turn = None, bytearray(), 0, None, None
    legal = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}

    def report():
        roles, faults = [r // 4 for r in rows], [r % 4 for r in rows]
        gaps = 0 if first_turn is None else last_turn - first_turn + 1 - seen
        illegal = sum(pair not in legal for pair in zip(roles, roles[1:]))
        return (last, gaps, *(faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)), illegal, *cheapest_edits(bytes(rows)))

    names = [c.split()[0] for c in REPORT.split(", ")]
    for batch in batches:
        done = []
        for conv_id, turn, row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "row"))):
            if row is None:
                if last is not None:
                    done.append(report())
                last, rows, seen, first_turn, last_turn = conv_id, bytearray(), 0, None, None
                continue
            rows.append(row)
            if turn is not None and turn != last_turn:
                seen, last_turn = seen + 1, turn
                first_turn = turn if first_turn is None else first_turn
        yield pa.RecordBatch.from_pylist([dict(zip(names, d)) for d in done], _schema(REPORT))
    if last is not None:
        yield pa.RecordBatch.from_pylist([dict(zip(names, report()))], _schema(REPORT))


def _schema(columns: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, columns.split(", "))])


def _hashed(turns: DataFrame) -> DataFrame:
    """The turns with the hashes that order those of one ``turn``."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text"),
                        F.xxhash64(role, text).alias("a"), F.xxhash64(text, role, F.lit(1)).alias("b"))


def repair_reports(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Store one row per conversation: its faults, and the cheapest edits that repair it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns go by ``turn`` (null first), ties
    by a hash of role and text; null roles and texts are empty. ``conversations`` lists all ``conv_id``, also those
    without turns, whose report is all zeros. Other columns are ignored.

    A row's first fault counts: ``blank``, ``duplicate`` (role and text came before) or ``truncated``
    (does not end in . ! or ?). ``gaps`` are turn numbers left out, ``illegal`` adjacent roles
    that may not meet. Deleting costs 4, inserting and correcting a role 3, and a truncated row that stays 3.
    """
    share_package(turns.sparkSession)
    order = [F.col("turn").asc_nulls_first(), "a", "b"]
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0)
    fault = F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK).when(
        ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*+\z"), TRUNCATED).otherwise(FINE)
    same = Window.partitionBy("conv_id", "a", "b").orderBy(F.col("turn").asc_nulls_first())
    narrow = _hashed(turns).select("conv_id", "turn", "a", "b", role.alias("role"), fault.alias("fault"))
    fault = F.when((F.row_number().over(same) > 1) & (F.col("fault") != BLANK), DUPLICATE).otherwise(F.col("fault"))
    narrow = narrow.select("conv_id", "turn", "a", "b", (4 * F.col("role") + fault).alias("row"))
    none = F.lit(None).cast("long")
    names = conversations.select("conv_id").distinct().select(
        "conv_id", none.alias("turn"), none.alias("a"), none.alias("b"), none.cast("int").alias("row"))
    in_order = names.unionByName(narrow).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("row").isNotNull(), *order, F.col("row") % 4 == DUPLICATE)
    return store(in_order.select("conv_id", "turn", "row").mapInArrow(_judge, REPORT), "reports")


def _apply(batches):
    """The turns of each conversation after its edits; the first row of each brings them."""
    roles = {USER: "user", ASSISTANT: "assistant"}
    edits, at, state, place, last = "", 0, START, 0, None
    for batch in batches:
        out = []

        def insert():
            nonlocal at, state, place
            while at < len(edits) and edits[at] == "I":
                state, at, place = NEXT[state], at + 1, place + 1
                out.append((last, place, roles[state], ""))

        for conv_id, audit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if audit is not None:
                insert()
                edits, at, state, place, last = audit, 0, START, 0, conv_id
                continue
            insert()
            edit, at = edits[at], at + 1
            if edit != "D":
                state = NEXT[state] if edit == "R" else INITIALS.index(role[0]) + 1
                place += 1
                out.append((conv_id, place, roles[state] if edit == "R" else role, text))
        yield _turns(out)
    out = []
    while at < len(edits):
        state, at, place = NEXT[state], at + 1, place + 1
        out.append((last, place, roles[state], ""))
    yield _turns(out)


def _turns(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 4, _schema(TURN))], schema=_schema(TURN))


def repaired_turns(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """The conversations after the edits of their reports: ``conv_id``, ``place`` (from 1), ``role``, ``text``.

    Each conversation's turns come one after another, in order.
    """
    none = F.lit(None)
    heads = reports.select("conv_id", none.cast(turns.schema["turn"].dataType).alias("turn"), none.cast("string").alias("role"),
                           none.cast("string").alias("text"), none.cast("long").alias("a"), none.cast("long").alias("b"), "audit")
    rows = heads.unionByName(_hashed(turns).withColumn("audit", none.cast("string")))
    in_order = rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "a", "b")
    return in_order.select("conv_id", "audit", "role", "text").mapInArrow(_apply, TURN)


def _digest(batches):
    last, state = None, None
    for batch in batches:
        done = []
        for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if conv_id != last:
                if state:
                    done.append({"conv_id": last, "repaired_sha256": state.hexdigest()})
                last, state = conv_id, hashlib.sha256()
            else:
                state.update(b"\n")
            state.update(f"{role}:{text}".encode())
        yield pa.RecordBatch.from_pylist(done, _schema("conv_id long, repaired_sha256 string"))
    if state:
        yield pa.RecordBatch.from_pylist([{"conv_id": last, "repaired_sha256": state.hexdigest()}])


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each conversation's report with ``repaired_sha256``, of its repaired ``role:text`` lines."""
    reports = repair_reports(turns, conversations)
    digests = repaired_turns(turns, reports).mapInArrow(_digest, "conv_id long, repaired_sha256 string")
    return reports.join(digests, "conv_id", "left").fillna(NO_TURNS, ["repaired_sha256"])
