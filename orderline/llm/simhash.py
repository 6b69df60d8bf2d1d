"""Near-duplicate documents by SimHash fingerprints and meet-in-the-middle ball hashing."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderline.llm.components import connected_components
from orderline.llm.text import with_identity, words_of
from orderline.sources.workspace import ensure_checkpoint_dir

HASH_SEED = 42
_BLOCK = 1 << 16  # hashes whose bits are counted at a time


def simhash(text: str | None, shingle_words: int) -> int:
    """64-bit fingerprint of a text's word shingles, repeats included, ASCII letters lower-cased; 0 without words.

    A text shorter than a shingle counts as one.  A bit is set when it is set
    in over half of the shingles' hashes.
    """
    words = words_of(text)
    if not words:
        return 0
    words = b" ".join(words).lower().split(b" ")
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.dtype("<u8"), len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _BLOCK):
        bits = np.unpackbits(hashes[i : i + _BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """``simhash`` of a text column as a signed long."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return fingerprints(text)


def fingerprint_text(value: Column) -> Column:
    return F.lpad(F.lower(F.hex(value)), 16, "0")


def ball(bits: int) -> list[tuple[int, int]]:
    """``(mask, set bits)`` of every 64-bit mask with at most ``bits`` set, masks as signed longs."""
    masks = ((sum(1 << i for i in c), n) for n in range(bits + 1) for c in combinations(range(64), n))
    return [(m - (1 << 64) if m >> 63 else m, n) for m, n in masks]


def links_within(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that join all ``nodes(node, fingerprint)`` within ``max_bits`` of each other, directly or through others.

    Fingerprints must be distinct.  Two of them differ in at most
    ``max_bits`` exactly if some value lies within half of that (rounded up)
    of one and half (rounded down) of the other.  So every fingerprint emits
    its ball of variants, and those that meet in a variant are linked to the
    smallest node of the inner half: a bucket holds at most a ball of
    fingerprints, and gives a star instead of all its pairs.
    """
    inner, variants = max_bits // 2, ball((max_bits + 1) // 2)
    masks = F.array(*[F.struct(F.lit(m).cast("long").alias("mask"), F.lit(n <= inner).alias("inner")) for m, n in variants])
    spread = nodes.select("node", "fingerprint", F.explode(masks).alias("v")).select("node", "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("v.mask")).alias("variant"), "v.inner")
    bucket = Window.partitionBy("variant")
    centre = F.min(F.when(F.col("inner"), F.struct("node", "fingerprint"))).over(bucket)
    met = spread.withColumn("centre", centre).where("centre.node <> node")
    close = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("centre.fingerprint"))) <= max_bits
    return met.where(close).select(F.col("node").alias("a"), F.col("centre.node").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component, component_id)`` and its identity per row of ``docs``; fingerprints as signed longs.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits.  ``component`` is the smallest fingerprint reachable
    over links and tells groups apart; ``component_id`` is the smallest
    ``doc_id`` of the group, null where none has an id, and the same for
    groups that share that id.  Copies share a fingerprint and enter the
    search once, so a group of copies costs one row however large it is.
    Null and empty texts have fingerprint 0 and are linked like any other.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = with_identity(docs, "doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")).checkpoint()
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).withColumn("node", F.col("fingerprint")).checkpoint()
    found = connected_components(links_within(nodes, max_bits).checkpoint())  # both of its first steps read the links
    grouped = nodes.join(found, "node", "left").select("fingerprint", "first_id", F.coalesce("component", "node").alias("component")).checkpoint()
    ids = grouped.groupBy("component").agg(F.min("first_id").alias("component_id")).checkpoint()
    named = grouped.join(ids, "component").select("fingerprint", "component", "component_id").checkpoint()
    return prints.join(named, "fingerprint").select("_id", "_hash", "doc_id", "fingerprint", "component", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest ``doc_id``; different texts under one id, or none, are different documents."""
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_id", "_hash"))
    kept = near_duplicates(docs, shingle_words, max_bits).groupBy("component").agg(first.alias("first")).select("first._id", "first._hash")
    rows = with_identity(docs, F.struct(*docs.columns).alias("_row"))
    return rows.join(kept, ["_id", "_hash"], "left_semi").dropDuplicates(["_id", "_hash"]).select("_row.*")
