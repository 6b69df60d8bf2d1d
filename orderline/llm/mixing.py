"""Mix sources to target weights by pivotal dependent rounding of copy numbers."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderline.llm.text import id_of, with_identity, word_count
from orderline.operators.scd import assign_surrogate_keys
from orderline.sources.workspace import ensure_checkpoint_dir

MAX_REPEATS = 3
GROUP_ROWS = 10_000  # documents that one task rounds against each other, about
FAN_IN = 1_000  # groups whose remainders meet at the next level of the tree

_ROUNDED = "_id string, _hash long, size long, source_no long, source_size long, target double, whole long, part double, size_class int, block long"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``(source, source_no, source_size, target)`` of ``sizes(source, source_size)``.

    Sources in code-point order, null last, take ``weights`` in turn and
    share the total size by them.  No target exceeds ``max_repeats`` times
    its source's size; what such sources leave is shared by weight among the
    others until none is above.  Each sharing is one aggregate over the
    sources.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1).cast("int")).cast("double")
    sources = assign_surrogate_keys(sizes, ["source"], 0, "source_no").withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(max_repeats))).checkpoint()
    total, all_weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    share, before = (total or 0) / (all_weights or 1), -1.0
    while share > before:
        full = F.col("weight") * F.lit(share) >= F.col("most")
        taken, open_weight = sources.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        before, share = share, (total - (taken or 0)) / open_weight if open_weight else share
    return sources.select("source", "source_no", "source_size", F.least(F.col("weight") * F.lit(share), "most").alias("target"))


def _pivot(size: np.ndarray, part: np.ndarray, seed: int) -> np.ndarray:
    """Round ``part`` to 0 or 1 for all rows but one at most, keeping the sum of ``size * part``.

    One row at a time meets the row still open: words move from one to the
    other until either is whole.  The direction is drawn so that the expected
    part of both stays as it was.
    """
    part, draws, open_row = part.copy(), np.random.default_rng(seed).random(len(part)), -1
    for i in np.flatnonzero((part > 0) & (part < 1)):
        if open_row < 0:
            open_row = i
            continue
        a, b = open_row, i
        up = min((1 - part[a]) * size[a], part[b] * size[b])  # words that b can give to a
        down = min(part[a] * size[a], (1 - part[b]) * size[b])
        move = up if draws[i] * (up + down) < down else -down
        part[a] += move / size[a]
        part[b] -= move / size[b]
        for row in (a, b):
            if abs(part[row] - round(part[row])) < 1e-9:
                part[row] = round(part[row])
        open_row = next((row for row in (a, b) if 0 < part[row] < 1), -1)
    return part


def _round_group(group: pd.DataFrame, seed: int) -> pd.DataFrame:
    group = group.sort_values(["_id", "size", "_hash"], ignore_index=True)
    draw = zlib.crc32(f"{group._id.iloc[0]} {len(group)} {seed}".encode())
    return group.assign(part=_pivot(group["size"].to_numpy(float), group.part.to_numpy(float), draw))


def _settle(group: pd.DataFrame, max_repeats: int) -> pd.DataFrame:
    """Round what is left of one source down, largest first; smaller documents make up for it, ``max_repeats`` times at most."""
    group, carry, parts = group.sort_values(["size", "_id", "_hash"], ascending=False, ignore_index=True), 0.0, []
    for size, part, whole in zip(group["size"], group.part, group.whole):
        wanted = size * part + carry
        parts.append(float(min(wanted // size, max_repeats - whole)))
        carry = wanted - size * parts[-1]
    return group.assign(part=parts)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_repeats: int = MAX_REPEATS, seed: int = 7) -> DataFrame:
    """``(doc_id, size, source_size, target, copies, taken)`` and its identity per row of ``docs``.

    A document's expected number of copies is its source's target over its
    source's size.  Its whole part is taken as it is.  The fractional parts
    are rounded against each other within groups of one source and one size
    class (a power of two), so that their words add up as before; each group
    leaves one open document at most.  These meet again level by level, and
    the last few of each source are settled from the largest to the smallest.
    The same rows give the same mix.  Texts without words, null ones too,
    weigh nothing and are taken once for each whole copy that is due.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = with_identity(docs, "source", word_count(F.col("text")).alias("size")).checkpoint()
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats).withColumnRenamed("source", "_source")
    blocks = 1 + sized.count() // GROUP_ROWS
    due = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    rows = (
        sized.join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("whole", F.floor(due + 1e-12))
        .withColumn("part", F.when(F.col("size") > 0, F.greatest(F.lit(0.0), due - F.col("whole"))).otherwise(0.0))
        .withColumn("size_class", F.floor(F.log2(F.greatest("size", F.lit(1)))).cast("int"))
        .withColumn("block", F.pmod(F.xxhash64("_id", "_hash"), F.lit(blocks)))
        .select(*[x.split()[0] for x in _ROUNDED.split(", ")])
    )
    is_open = (F.col("part") > 0) & (F.col("part") < 1)
    done = []
    while True:
        level = len(done)
        rows = rows.groupBy("source_no", "size_class", "block").applyInPandas(lambda g: _round_group(g, seed + level), _ROUNDED).checkpoint()
        done.append(rows.where(~is_open))
        rows = rows.where(is_open)
        if blocks == 1:
            break
        blocks = -(-blocks // FAN_IN)
        rows = rows.withColumn("block", F.pmod("block", F.lit(blocks)))
    done.append(rows.groupBy("source_no").applyInPandas(lambda g: _settle(g, max_repeats), _ROUNDED).checkpoint())
    rounded = done[0]
    for more in done[1:]:
        rounded = rounded.union(more)
    copies = (F.col("whole") + F.col("part")).cast("long")
    return rounded.select(id_of(F.col("_id"), docs).alias("doc_id"), "size", "source_size", "target", copies.alias("copies"), (F.col("size") * copies).alias("taken"), "_id", "_hash")


def take_mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), **options) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it; rows that share both id and text are taken equally often."""
    copies = mix_sources(docs, weights, **options).where("copies > 0").groupBy("_id", "_hash").agg(F.max("copies").alias("copies"))
    taken = with_identity(docs, F.struct(*docs.columns).alias("_row")).join(copies, ["_id", "_hash"])
    return taken.select("_row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("_row.*")
