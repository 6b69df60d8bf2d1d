"""Repair the turn structure of conversations with the cheapest edits, found by Dijkstra searches from both ends.

A conversation is in order when its roles read: a system turn or none, then
user and assistant in turn, ending with the assistant.  Roles go by their
initials.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import pairwise

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderline.operators.scd import assign_surrogate_keys
from orderline.sources.workspace import ensure_checkpoint_dir

SPACES = " \t\n\x0b\f\r"
PIECE_TURNS = 512  # turns that one search covers; longer conversations are searched in pieces

RETAG, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3  # costs; keeping a whole turn is free

#: What may follow: the conversation's start, its system turn, a question, an answer.
START, OPENED, ASKED, ANSWERED = range(4)
FOLLOWS = {(START, "s"): OPENED, (START, "u"): ASKED, (OPENED, "u"): ASKED, (ASKED, "a"): ANSWERED, (ANSWERED, "u"): ASKED}
ENDS = (START, ANSWERED)
LEGAL_PAIRS = ("su", "ua", "au")
#: The role that an inserted or re-tagged turn gets after each state.
WANTED = {state: "assistant" if state == ASKED else "user" for state in range(4)}
_INSERTS = [(state, FOLLOWS[state, role[0]], INSERT, "I") for state, role in WANTED.items()]


@lru_cache(maxsize=None)
def turn_edits(initial: str, fault: str) -> list[tuple[int, int, int, str]]:
    """``(state before, state after, cost, edit)`` of everything that can be done with one turn; ``fault`` is ``d`` where it must go and ``t`` where it is cut off."""
    edits = [(state, state, DELETE, "D") for state in WANTED]
    if fault != "d":
        extra = UNFINISHED if fault == "t" else 0
        edits += [(state, after, extra, "K") for (state, role), after in FOLLOWS.items() if role == initial]
        edits += [(state, FOLLOWS[state, role[0]], RETAG + extra, "R") for state, role in WANTED.items()]
    return edits


def cheapest_audit(turns: str, entry: int, exits: tuple[int, ...], last: bool = True) -> tuple[int, str] | None:
    """Cost and edits of the cheapest way from state ``entry`` before all ``turns`` to one of ``exits`` after them; None where there is none.

    ``turns`` has two letters per turn, its initial and its fault.  One
    search starts at the first turn, the other at the last.  They stop once
    no cheaper or equally cheap way can cross unseen; of all crossings, the
    one whose joined edits come first in the alphabet wins.  Among equal
    costs each search settles places nearer to its start first, so that a
    place is left only when its own best edits are known.  Turns are
    inserted behind the last one only where ``last`` is set.
    """
    n = len(turns) // 2
    best = [{(0, entry): (0, "")}, {(n, state): (0, "") for state in exits}]
    heaps = [[(cost, 0, place) for place, (cost, _) in side.items()] for side in best]
    settled, shortest = [set(), set()], float("inf")
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= shortest:
        back = heaps[1][0] < heaps[0][0]
        cost, _, place = heappop(heaps[back])
        if place in settled[back]:
            continue
        settled[back].add(place)
        (at, state), audit = place, best[back][place][1]
        row = at - back
        options = [(at, edit) for edit in _INSERTS if at < n or last]
        if 0 <= row < n:
            options += [(at + 1 - 2 * back, edit) for edit in turn_edits(turns[2 * row], turns[2 * row + 1])]
        for there, (before, after, more, letter) in options:
            if (after if back else before) != state:
                continue
            node = there, before if back else after
            found = cost + more, letter + audit if back else audit + letter
            if node not in settled[back] and found < best[back].get(node, (float("inf"), "")):
                best[back][node] = found
                heappush(heaps[back], (found[0], n - there if back else there, node))
            if node in best[not back]:
                shortest = min(shortest, found[0] + best[not back][node][0])
    met = [(cost + best[1][node][0], audit + best[1][node][1]) for node, (cost, audit) in best[0].items() if node in best[1]]
    return min(met, default=None)


@lru_cache(maxsize=50_000)
def routes(turns: str, first: bool, last: bool) -> list[tuple[int, int, int, str]]:
    """``(entry, exit, cost, edits)`` between all states that a piece of a conversation can start and end in; to any good end for its last piece."""
    found = []
    for entry in [START] if first else WANTED:
        for exits in [ENDS] if last else [(state,) for state in WANTED]:
            if way := cheapest_audit(turns, entry, exits, last):
                found.append((entry, exits[0], *way))
    return found


def join_routes(pieces: list[list[tuple[int, int, int, str]]]) -> tuple[int, list[int], list[str]]:
    """Total cost, and the state before and the edits of each piece, of the cheapest way through all pieces.

    Costs are added up from the end.  Edits of a piece end with its last turn,
    so none begins another, and the first in the alphabet can be chosen piece by piece.
    """
    ahead = [{START: 0}]
    for i, ways in enumerate(reversed(pieces)):
        costs = {}
        for entry, leaving, cost, _ in ways:
            rest = ahead[-1].get(leaving) if i else 0
            if rest is not None:
                costs[entry] = min(cost + rest, costs.get(entry, cost + rest))
        ahead.append(costs)
    ahead.reverse()
    state, entries, audits = START, [], []
    for i, ways in enumerate(pieces):
        rest = ahead[i + 1] if i + 1 < len(pieces) else {leaving: 0 for _, leaving, _, _ in ways}
        audit, leaving = min((audit, leaving) for entry, leaving, cost, audit in ways if entry == state and leaving in rest and cost + rest[leaving] == ahead[i][state])
        entries.append(state)
        audits.append(audit)
        state = leaving
    return ahead[0][START], entries, audits


def edited_turns(turns: str, entry: int, audit: str) -> list[tuple[str, int | None, str | None]]:
    """``(edit, turn, new role)`` of every turn that a piece keeps or gets."""
    state, at, out = entry, 0, []
    for edit in audit:
        if edit == "D":
            at += 1
            continue
        role = None if edit == "K" else WANTED[state]
        state = FOLLOWS[state, (role or turns[2 * at])[0]]
        out.append((edit, None if edit == "I" else at, role))
        at += edit != "I"
    return out


def _key(conv_id: Column) -> Column:
    """A conversation id as text that is never null."""
    return F.coalesce(F.concat(F.lit("="), conv_id.cast("string")), F.lit(""))


def _id(key: Column, kind: T.DataType) -> Column:
    return F.when(key != "", F.substring(key, 2, F.length(key))).cast(kind)


def turn_faults(turns: DataFrame) -> DataFrame:
    """``(key, turn, role, digest, place, fault)`` per turn, without its text.

    ``place`` numbers all turns by conversation and turn, null turns first and
    equal turns by role and digest.  The first fault that applies counts:
    ``blank``, ``duplicate`` of an earlier turn's role and text, ``truncated``
    before the end of a sentence.  Only the first turn of each role and text
    is looked for, so frequent texts meet as few rows.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    trimmed = F.rtrim(text, F.lit(SPACES))
    looked = turns.select(
        _key(F.col("conv_id")).alias("key"), "turn", F.col("turn").isNotNull().alias("timed"), role.alias("role"), F.md5(text).alias("digest"),
        (trimmed == "").alias("blank"), (~F.right(trimmed, F.lit(1)).isin(".", "!", "?")).alias("truncated"),
    )
    placed = assign_surrogate_keys(looked, ["key", "timed", "turn", "role", "digest"], 0, "place").drop("timed").checkpoint()
    firsts = placed.where(~F.col("blank")).groupBy("key", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("truncated"), "truncated")
    return placed.join(firsts, "place", "left").select("key", "turn", "role", "digest", "place", fault.alias("fault"))


def _records(columns: str, rows: Iterator[tuple]) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def piece_routes(turns: Column, first: Column, last: Column) -> Column:
    """``routes`` of a column of pieces."""

    @F.pandas_udf("array<struct<entry:int,exit:int,cost:long,audit:string>>")
    def found(turns: pd.Series, first: pd.Series, last: pd.Series) -> pd.Series:
        return pd.Series([_records("entry exit cost audit", routes(*piece)) for piece in zip(turns, first, last)])

    return found(turns, first, last)


def cheapest_ways(pieces: Column) -> Column:
    """Cost of each conversation's edits, its neighbouring roles out of order, and the state before and edits of each piece."""

    @F.pandas_udf("cost long, illegal long, ways array<struct<entry:int,audit:string>>")
    def joined(conversations: pd.Series) -> pd.DataFrame:
        rows = []
        for pieces in conversations:
            cost, entries, audits = join_routes([[(w["entry"], w["exit"], w["cost"], w["audit"]) for w in p["routes"]] for p in pieces])
            initials = "".join(p["turns"][::2] for p in pieces)
            rows.append((cost, sum(a + b not in LEGAL_PAIRS for a, b in pairwise(initials)), _records("entry audit", zip(entries, audits))))
        return pd.DataFrame(rows, columns=["cost", "illegal", "ways"])

    return joined(pieces)


def applied_edits(turns: Column, entry: Column, audit: Column) -> Column:
    """``edited_turns`` of a column of pieces."""

    @F.pandas_udf("array<struct<edit:string,at:int,role:string>>")
    def edited(turns: pd.Series, entry: pd.Series, audit: pd.Series) -> pd.Series:
        return pd.Series([_records("edit at role", edited_turns(*piece)) for piece in zip(turns, entry, audit)])

    return edited(turns, entry, audit)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation of ``turns(conv_id, turn, role, text)``, and its repaired turns.

    The first result has ``(conv_id, gaps, blank, duplicate, truncated,
    illegal, cost, audit)``: missing turn numbers, turns by fault,
    neighbouring roles out of order, and the edits (Keep, Rerole, Delete,
    Insert) in order.  The second has ``(conv_id, position, edit, role,
    text)``, where ``position`` only orders the turns.  Blank and repeated
    turns are deleted, inserted ones are empty.  Null roles and texts count as
    empty, turns without a conversation id form one conversation, and an
    empty table gives no rows.

    Turns travel without their texts and in pieces of bounded size, each
    searched in its own task; what meets per conversation is one row per
    piece.  Texts join the kept turns at the end.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    faults, kind = turn_faults(turns).checkpoint(), turns.schema["conv_id"].dataType
    initial = F.substring("role", 1, 1)
    letters = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("o"), F.when(F.col("fault") == "truncated", "t").when(F.col("fault").isNotNull(), "d").otherwise("."))
    row = F.struct("place", letters.alias("letters"), "role", "digest")
    counts = [F.count_if(F.coalesce(F.col("fault") == f, F.lit(False))).alias(f) for f in ("blank", "duplicate", "truncated")]
    pieces = faults.groupBy("key", F.floor(F.col("place") / PIECE_TURNS).alias("piece")).agg(F.array_sort(F.collect_list(row)).alias("rows"), *counts)
    pieces = pieces.withColumn("turns", F.array_join(F.transform("rows", lambda r: r["letters"]), "")).checkpoint()
    ends = pieces.groupBy("key").agg(F.min("piece").alias("head"), F.max("piece").alias("tail"))
    searched = pieces.drop("rows").join(ends, "key").withColumn("routes", piece_routes(F.col("turns"), F.col("piece") == F.col("head"), F.col("piece") == F.col("tail")))
    whole = searched.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("piece", "turns", "routes"))).alias("pieces"), *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")])
    plans = whole.withColumn("plan", cheapest_ways(F.col("pieces"))).select("key", "blank", "duplicate", "truncated", "plan.*", F.transform("pieces", lambda p: p["piece"]).alias("numbers")).checkpoint()

    gaps = faults.groupBy("key").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    audit = F.array_join(F.transform("ways", lambda w: w["audit"]), "")
    summary = plans.join(gaps, "key").select(_id(F.col("key"), kind).alias("conv_id"), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", audit.alias("audit"))

    chosen = plans.select("key", F.explode(F.arrays_zip(F.col("numbers").alias("piece"), F.col("ways").alias("way"))).alias("p")).select("key", "p.piece", "p.way")
    edited = pieces.join(chosen, ["key", "piece"]).select("key", "piece", "rows", F.posexplode(applied_edits(F.col("turns"), F.col("way.entry"), F.col("way.audit"))).alias("step", "e"))
    old = F.get("rows", F.col("e.at"))
    kept = edited.select("key", (F.col("piece") * (4 * PIECE_TURNS) + F.col("step")).alias("position"), "e.edit", F.col("e.role").alias("new_role"), old["role"].alias("role"), old["digest"].alias("digest"))
    text = F.coalesce("text", F.lit(""))
    texts = turns.select(_key(F.col("conv_id")).alias("key"), F.coalesce("role", F.lit("")).alias("role"), F.md5(text).alias("digest"), text.alias("text")).groupBy("key", "role", "digest").agg(F.first("text").alias("text"))
    repaired = kept.join(texts, ["key", "role", "digest"], "left").select(_id(F.col("key"), kind).alias("conv_id"), "position", "edit", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return summary, repaired


def conversation_hashes(turns: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` of each conversation's ``role:text`` lines in order of ``position``.

    Turns stream through in order, so a conversation of any length takes no
    more memory than a batch; a hash can only be computed from start to end.
    """
    kind = turns.schema["conv_id"].dataType

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, digest = None, None
        for batch in batches:
            done = []
            for key, role, text in zip(batch.key, batch.role, batch.text):
                line = f"{role}:{text}".encode()
                if key == current:
                    digest.update(b"\n" + line)
                    continue
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = key, hashlib.sha256(line)
            yield pd.DataFrame(done, columns=["key", "sha256"])
        if digest:
            yield pd.DataFrame([(current, digest.hexdigest())], columns=["key", "sha256"])

    rows = turns.select(_key(F.col("conv_id")).alias("key"), "position", "role", "text").repartition("key").sortWithinPartitions("key", "position")
    return rows.select("key", "role", "text").mapInPandas(hashed, "key string, sha256 string").select(_id(F.col("key"), kind).alias("conv_id"), "sha256")
