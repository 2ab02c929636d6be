"""Repair of conversations whose turns are missing, repeated, cut short or mislabelled.

A sound conversation is empty, or has user and assistant in turn after at most
one system turn.  Turns may be kept, given another role, deleted or inserted, at
a cost.  The cheapest edits are the lightest derivation of a sound conversation,
found by Knuth's algorithm: partial repairs wait on an agenda by cost and then
edits, each is final when it is taken off, and the search ends with the first
complete one.

Only one character pair per turn goes into that search.  Long conversations are
derived in runs of 64 turns, whose own lightest derivations are then joined in
the same way.  The edits are joined back to the turns by position, so no task
ever holds the texts of a conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from heapq import heappop, heappush

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from teamlens.llm.ordering import number_rows
from teamlens.llm.storage import stored

# Initials of the roles that may follow each initial; "" is the start.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
SOUND_ENDS = ("", "a")
SOUND_PAIRS = ("su", "ua", "au")
ROLES = {"u": "user", "a": "assistant"}
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
CUT_SHORT = 5
# Faults as they stand after a turn's role initial.
BLANK, DUPLICATE, TRUNCATED, NONE = "b", "d", "t", "."
OTHER_ROLE = "-"
RUN = 64
TURNS_TOGETHER = 1000

# For each state before it, what a part of a conversation can lead to: state, cost and edits.
Part = dict[str, list[tuple[str, int, str]]]


def turn(role: str, fault: str) -> Part:
    """The edits of one turn."""
    part: Part = {state: [(state, COST[DELETE], DELETE)] for state in FOLLOWS}
    if fault not in (BLANK, DUPLICATE):
        extra = CUT_SHORT if fault == TRUNCATED else 0
        for state, allowed in FOLLOWS.items():
            for initial in allowed:
                if initial == role:
                    part[state].append((initial, COST[KEEP] + extra, KEEP))
                elif initial in ROLES:
                    part[state].append((initial, COST[REROLE] + extra, REROLE))
    return part


def derive(parts: list[Part], start: str, ends: tuple[str, ...]) -> Iterator[tuple[str, int, str]]:
    """Lightest derivations of all ``parts`` from ``start``, one for each end state, lightest first.

    An item is a state after some number of parts.  Joining it with the next
    part, or inserting a turn, gives an item that is never lighter, so the first
    of its kind to leave the agenda is the lightest.
    """
    final = set()
    agenda = [(0, 0, "", start)]
    while agenda:
        cost, done, edits, state = heappop(agenda)
        if (done, state) in final:
            continue
        final.add((done, state))
        if done == len(parts) and state in ends:
            yield state, cost, edits
        for initial in FOLLOWS[state]:
            if initial in ROLES:
                heappush(agenda, (cost + COST[INSERT], done, edits + INSERT, initial))
        if done < len(parts):
            for after, more, added in parts[done][state]:
                heappush(agenda, (cost + more, done + 1, edits + added, after))


@lru_cache(maxsize=50_000)
def run_part(turns: str) -> Part:
    """One run of turns as a single part."""
    parts = [turn(*turns[i : i + 2]) for i in range(0, len(turns), 2)]
    return {state: list(derive(parts, state, tuple(FOLLOWS))) for state in FOLLOWS}


@lru_cache(maxsize=50_000)
def short_repair(turns: str) -> tuple[int, str]:
    _, cost, edits = next(derive([turn(*turns[i : i + 2]) for i in range(0, len(turns), 2)], "", SOUND_ENDS))
    return cost, edits


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits of ``turns``, a role initial and a fault for each turn.

    Of equally cheap edits the first in ASCII order are taken.
    """
    if len(turns) <= 2 * RUN:
        return short_repair(turns)
    parts = [run_part(turns[i : i + 2 * RUN]) for i in range(0, len(turns), 2 * RUN)]
    while len(parts) > RUN:
        groups = [parts[i : i + RUN] for i in range(0, len(parts), RUN)]
        parts = [{state: list(derive(group, state, tuple(FOLLOWS))) for state in FOLLOWS} for group in groups]
    _, cost, edits = next(derive(parts, "", SOUND_ENDS))
    return cost, edits


def repaired_turns(turns: str, edits: str) -> Iterator[tuple[int | None, str | None]]:
    """For each turn after the repair: its rank before (none if inserted) and its new role (none if kept)."""
    state, rank = "", 0
    for edit in edits:
        old = turns[2 * rank] if edit != INSERT else ""
        if edit != DELETE:
            state = old if edit == KEEP else next(initial for initial in FOLLOWS[state] if initial in ROLES)
            yield (None if edit == INSERT else rank), (None if edit == KEEP else ROLES[state])
        rank += edit != INSERT


def _plan(turns: pd.Series) -> pd.DataFrame:
    roles = turns.str[::2]
    illegal = [sum(pair not in SOUND_PAIRS for pair in map("".join, zip(text, text[1:]))) for text in roles]
    return pd.DataFrame([(*cheapest_edits(text), n) for text, n in zip(turns, illegal)], columns=["cost", "audit", "illegal"])


def _list_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("rank", pa.int64()), ("new_role", pa.string())])
    for batch in batches:
        for conv_id, turns, edits in zip(*(batch.column(i).to_pylist() for i in range(3))):
            rows = []
            for position, (rank, role) in enumerate(repaired_turns(turns, edits)):
                rows.append((conv_id, position, rank, role))
                if len(rows) == 10_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


@dataclass(frozen=True)
class Repairs:
    """``plans`` has one row per conversation, ``turns`` one per turn after the repair."""

    plans: DataFrame
    turns: DataFrame


def mark_faults(rows: DataFrame) -> DataFrame:
    """Add ``fault``, the first that a turn has: blank, the same as an earlier turn, or without an end mark."""
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    ended = F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    return rows.withColumn("fault", F.when(blank, BLANK).when(seen, DUPLICATE).when(~ended, TRUNCATED).otherwise(NONE))


def repair_conversations(rows: DataFrame) -> Repairs:
    """Repair the conversations of ``rows`` (``conv_id``, ``turn``, ``role``, ``text``; others are ignored).

    Turns are taken by ``turn``, missing ones first, and where it is the same by
    role and text.  A missing role or text counts as one space.  A role is known
    by its first letter, and one that starts with no known letter cannot be kept.
    A missing ``conv_id`` is a conversation of its own.  No rows give no repairs.
    """
    filled = rows.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    numbered = number_rows(mark_faults(filled), ["conv_id"], ["turn", "role", "text"])
    initial = F.substring("role", 1, 1)
    pair = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise(OTHER_ROLE), "fault")
    together = numbered.groupBy("conv_id", F.floor(F.col("rank") / TURNS_TOGETHER).alias("part")).agg(F.array_sort(F.collect_list(F.struct("rank", pair.alias("pair")))).alias("turns"))
    strings = together.select("conv_id", F.struct("part", F.array_join("turns.pair", "").alias("turns")).alias("part"))
    whole = strings.groupBy("conv_id").agg(F.array_join(F.array_sort(F.collect_list("part"))["turns"], "").alias("turns"))
    plan = F.pandas_udf(_plan, "cost long, audit string, illegal long")
    solved = stored(whole.withColumn("plan", plan("turns")).select("conv_id", "turns", "plan.*"), "repairs")

    times = numbered.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"), *[F.count_if(F.col("fault") == mark).alias(name) for name, mark in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))])
    times = times.withColumn("gaps", F.coalesce("gaps", F.lit(0).cast("long"))).withColumnRenamed("conv_id", "timed_id")
    plans = solved.join(times, F.col("conv_id").eqNullSafe(F.col("timed_id"))).select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    edits = solved.select("conv_id", "turns", "audit").mapInArrow(_list_turns, "conv_id long, position long, rank long, new_role string")
    old = numbered.select(F.col("conv_id").alias("old_id"), F.col("rank").alias("old_rank"), "role", "text")
    turns = edits.join(old, F.col("conv_id").eqNullSafe(F.col("old_id")) & (F.col("rank") == F.col("old_rank")), "left")
    return Repairs(plans, turns.select("conv_id", "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])
    running, current = None, None
    for batch in batches:
        done = []
        for conv_id, position, line in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if position == 0:
                if running:
                    done.append((current, running.hexdigest()))
                running, current = sha256(), conv_id
            else:
                running.update(b"\n")
            running.update(line.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
    if running:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([running.hexdigest()])], schema=schema)


def digest_conversations(turns: DataFrame) -> DataFrame:
    """``repaired_sha256`` of each conversation's turns as ``role:text`` lines, read one after another and never held together."""
    lines = turns.select("conv_id", "position", F.concat_ws(":", "role", "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInArrow(_digest, "conv_id long, repaired_sha256 string")


def repair_report(rows: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Faults, cheapest edits and digest of the repaired turns for every one of ``conv_ids``, also those without rows."""
    repairs = repair_conversations(rows)
    digests = digest_conversations(repairs.turns).withColumnRenamed("conv_id", "digest_id")
    plans = repairs.plans.withColumnRenamed("conv_id", "plan_id")
    joined = conv_ids.select("conv_id").distinct().join(plans, F.col("conv_id").eqNullSafe(F.col("plan_id")), "left").join(digests, F.col("conv_id").eqNullSafe(F.col("digest_id")), "left")
    counts = [F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return joined.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
