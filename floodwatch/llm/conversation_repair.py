"""Repair the turn structure of conversations with the cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user and an assistant
turn, or nothing. Turns may be kept, given another role, deleted or inserted, each at a
price; blank and repeated turns must go, and a turn that breaks off costs extra if it stays.

The cheapest edits are a shortest path over the turns with four states (what the
conversation so far ends with). The costs to the end are worked out backwards, but only kept
at about sqrt(n) checkpoints; walking forwards, each stretch between two checkpoints is
worked out again and the alphabetically first of the cheapest edits is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import inf, isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
DELETE, INSERT, RETITLE, TRUNCATED = 2, 5, 1, 5

# States: nothing so far, after a system, a user, an assistant turn. ``NEXT`` is where the
# role that may follow leads: a user turn everywhere but after a user turn.
USER, ASSISTANT = 2, 3
NEXT = (USER, USER, ASSISTANT, USER)
#: Cost of ending in each state, with the turns to insert.
END = (0, 2 * INSERT, INSERT, 0)

# A turn is one byte: its role (0 other, 1 system, 2 user, 3 assistant) and 4 times its fault.
SOUND, BROKEN_OFF, UNFIT = 0, 1, 2


def _kept(state: int, turn: int) -> int | None:
    """State after keeping a turn as it is, None if its role may not follow."""
    role = turn % 4
    if role == 1:
        return 1 if state == 0 else None
    return role if role and NEXT[state] == role else None


@lru_cache(maxsize=100_000)
def costs_before(after: tuple[float, ...], turn: int) -> tuple[float, tuple[float, ...]]:
    """Costs to the end from before a turn, given those from after it, as (least, rest).

    The rest is relative to the least cost. There are few such vectors, so most are looked up.
    """
    extra = TRUNCATED if turn // 4 == BROKEN_OFF else 0
    costs = [DELETE + after[state] for state in range(4)]
    if turn // 4 != UNFIT:
        for state in range(4):
            costs[state] = min(costs[state], RETITLE + extra + after[NEXT[state]])
            if (kept := _kept(state, turn)) is not None:
                costs[state] = min(costs[state], extra + after[kept])
    for _ in range(2):  # inserting a whole pair leads back to where one was
        costs = [min(costs[state], INSERT + costs[NEXT[state]]) for state in range(4)]
    least = min(costs)
    return least, tuple(c - least for c in costs)


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """Least cost and the edits in order: D(elete), I(nsert), K(eep), R(ename the role).

    Of equally cheap edits the alphabetically first string is returned.
    """
    stretch = isqrt(len(turns)) + 1
    checkpoints, costs, total = {len(turns): END}, END, 0.0
    for i in range(len(turns) - 1, -1, -1):
        least, costs = costs_before(costs, turns[i])
        total += least
        if i % stretch == 0:
            checkpoints[i] = costs
    total += costs[0]

    edits, state = [], 0
    for start in range(0, len(turns), stretch):
        stop = min(start + stretch, len(turns))
        later = [checkpoints[stop]]
        for i in range(stop - 1, start, -1):
            later.append(costs_before(later[-1], turns[i])[1])
        for i in range(start, stop):
            after = later.pop()
            least, before = costs_before(after, turns[i])
            extra = TRUNCATED if turns[i] // 4 == BROKEN_OFF else 0
            while True:
                left = least + before[state]
                if DELETE + after[state] == left:
                    edits.append("D")
                elif INSERT + least + before[NEXT[state]] == left:
                    edits.append("I")
                    state = NEXT[state]
                    continue
                else:
                    kept = _kept(state, turns[i])
                    keep = kept is not None and extra + after[kept] == left
                    edits.append("K" if keep else "R")
                    state = kept if keep else NEXT[state]
                break
    while END[state]:
        edits.append("I")
        state = NEXT[state]
    return int(total), "".join(edits)


def _in_order(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Columns conv, turn, role, text and what orders turns of one number: role, then text."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(" "))
    return turns.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).cast("bigint").alias("turn"),
        F.coalesce(F.col(role_col).cast("string"), F.lit(" ")).alias("role"), text.alias("text"),
        F.substring(text, 1, 64).alias("start"), F.unhex(F.md5(text)).alias("digest"),
    )


def _fault(again: Column) -> Column:
    last = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    return F.when(last == "", "blank").when(again, "duplicate").when(~last.isin(".", "!", "?"), "truncated")


class _Conversation:
    """What is known of a conversation whose turns arrive in order."""

    def __init__(self, conv) -> None:
        self.conv, self.turns, self.last = conv, bytearray(), None
        self.count = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
        self.first_number = self.number = None
        self.numbers = 0

    def add(self, number: int | None, initial: str, fault: str | None) -> None:
        if fault:
            self.count[fault] += 1
        if self.last is not None and self.last + initial not in ("su", "ua", "au"):
            self.count["illegal"] += 1
        self.last = initial
        if number is not None and number != self.number:
            self.first_number = number if self.first_number is None else self.first_number
            self.number = number
            self.numbers += 1
        role = " sua".find(initial) if initial else 0
        self.turns.append(max(0, role) + 4 * (SOUND if fault is None else BROKEN_OFF if fault == "truncated" else UNFIT))

    def row(self) -> tuple:
        cost, edits = cheapest_edits(bytes(self.turns))
        gaps = self.number - self.first_number + 1 - self.numbers if self.numbers else 0
        return (self.conv, gaps, *self.count.values(), cost, edits)


def examine_conversations(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Faults and cheapest repair of every conversation, one row each.

    Returns the conversation's id, ``gaps`` (missing turn numbers), ``blank``, ``duplicate`` and
    ``truncated`` turns (each counted for its first fault), ``illegal`` neighbours, the
    repair's ``cost`` and its ``edits``. Turns are taken in order of their number, null first;
    turns of one number by role and text. A null role or text counts as a space, a null id is a
    conversation of its own; an empty table gives an empty result.

    Only the faults of a turn are shuffled, not its text, and a conversation under
    examination takes a byte or two a turn, however long it is.
    """
    ordered = _in_order(turns, conv_col, turn_col, role_col, text_col)
    same_text = Window.partitionBy("conv", "role", "digest").orderBy("turn")
    last = F.rtrim("text", F.lit(WHITE_SPACE))
    facts = ordered.select(
        "conv", "turn", "role", "start", "digest", F.substring("role", 1, 1).alias("initial"), F.substring(last, -1, 1).alias("text")
    ).repartition("conv")
    facts = facts.withColumn("again", F.row_number().over(same_text) > 1)
    facts = facts.withColumn("fault", _fault(F.col("again"))).sortWithinPartitions("conv", "turn", "role", "start", "digest", "again")
    names = ["conv", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "edits"]
    id_type = turns.schema[conv_col].dataType.simpleString()
    schema = f"conv {id_type}, {', '.join(f'{n} bigint' for n in names[1:-1])}, edits string"

    def examine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, kind = None, None

        def rows(done: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*done)) or [()] * len(names)
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], kind), *(pa.array(c, pa.int64()) for c in columns[1:-1]), pa.array(columns[-1], pa.string())], names
            )

        for batch in batches:
            kind, done = batch.column(0).type, []
            for conv, *turn in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or conv != current.conv:
                    if current is not None:
                        done.append(current.row())
                    current = _Conversation(conv)
                current.add(*turn)
            yield rows(done)
        if current is not None:
            yield rows([current.row()])

    found = facts.select("conv", "turn", "initial", "fault").mapInArrow(examine, schema)
    return found.withColumnRenamed("conv", conv_col)


def repaired_turns(
    turns: DataFrame,
    examined: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """The repaired conversations: id, ``place`` (from 0), ``role`` and ``text`` of every turn.

    ``examined`` is the result of :func:`examine_conversations` on the same turns. Every
    conversation lies in one partition, in order. Its edits arrive before its turns, so
    the turns pass by as a stream and are never held together.
    """
    ordered = _in_order(turns, conv_col, turn_col, role_col, text_col).withColumn("edits", F.lit(None).cast("string"))
    plans = examined.select(F.col(conv_col).alias("conv"), "edits")
    both = ordered.unionByName(plans, allowMissingColumns=True).repartition("conv")
    both = both.sortWithinPartitions("conv", F.col("edits").isNull(), "turn", "role", "start", "digest")
    id_type = turns.schema[conv_col].dataType.simpleString()

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, at, state, place = "", 0, 0, 0
        for batch in batches:
            kept: list[tuple] = []

            def put(conv, role: str, text: str) -> None:
                nonlocal state, place
                state = 1 if role[:1] == "s" and state == 0 else NEXT[state]
                kept.append((conv, place, role, text))
                place += 1

            def insert(conv) -> None:
                nonlocal at
                while edits[at : at + 1] == "I":
                    put(conv, "assistant" if NEXT[state] == ASSISTANT else "user", "")
                    at += 1

            for conv, role, text, plan in zip(*(c.to_pylist() for c in batch.columns)):
                if plan is not None:
                    edits, at, state, place = plan, 0, 0, 0
                    insert(conv)
                    continue
                edit = edits[at]
                at += 1
                if edit == "K":
                    put(conv, role, text)
                elif edit == "R":
                    put(conv, "assistant" if NEXT[state] == ASSISTANT else "user", text)
                insert(conv)
            columns = list(zip(*kept)) or [()] * 4
            kinds = (batch.column(0).type, pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["conv", "place", "role", "text"])

    mended = both.select("conv", "role", "text", "edits").mapInArrow(repair, f"conv {id_type}, place bigint, role string, text string")
    return mended.withColumnRenamed("conv", conv_col)
