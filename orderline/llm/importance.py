"""Select documents that resemble a target by importance resampling over hashed n-grams."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderline.llm.text import with_identity, words_of
from orderline.operators.scd import assign_surrogate_keys
from orderline.sources.workspace import ensure_checkpoint_dir

BUCKETS = 10_000
TARGET_ROWS = 20_000  # rated texts that the target's model is counted from, at most


def ngram_counts(text: str | None, buckets: int = BUCKETS) -> np.ndarray:
    """How many of a text's words and pairs of words fall in each hash bucket; ASCII letters lower-cased."""
    words = b" ".join(words_of(text)).lower().split()
    codes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    pairs = (codes[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[1:]) >> np.uint64(20)
    return np.bincount(np.concatenate([codes, pairs]).astype(np.uint64) % np.uint64(buckets), minlength=buckets)


def bucket_totals(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Bucket counts over all ``texts(text, target)``, two rows: all of them, and those that are targets."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((2, buckets), np.int64)
        for batch in batches:
            for text, target in zip(batch.text, batch.target):
                counts = ngram_counts(text, buckets)
                totals[0] += counts
                if target:
                    totals[1] += counts
        kind, bucket = totals.nonzero()
        yield pd.DataFrame({"kind": kind, "bucket": bucket, "n": totals[kind, bucket]})

    rows = texts.select("text", "target").mapInPandas(add, "kind long, bucket long, n long").groupBy("kind", "bucket").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros((2, buckets))
    totals[rows.kind.to_numpy(int), rows.bucket.to_numpy(int)] = rows.n
    return totals


def log_ratio(totals: np.ndarray) -> np.ndarray:
    """Per bucket the logarithm of its probability in the target over that in all texts, one added to each count."""
    smooth = totals + 1.0
    share = np.log(smooth / smooth.sum(axis=1, keepdims=True))
    return share[1] - share[0]


def importance(text: Column, ratio: np.ndarray) -> Column:
    """Log-importance of each text: the sum of its n-grams' ratios, 0 without words."""

    @F.pandas_udf("double")
    def weights(texts: pd.Series) -> pd.Series:
        return pd.Series([float(ngram_counts(t, len(ratio)) @ ratio) for t in texts], dtype=float)

    return weights(text)


def target_ids(labels: DataFrame, target_rows: int) -> DataFrame:
    """Ids of at most ``target_rows`` texts that ``labels`` rates 1 for quality, drawn by a hash of the id."""
    return labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(target_rows)


def resample(docs: DataFrame, labels: DataFrame, keep_share: float = 0.8, seed: int = 11, target_rows: int = TARGET_ROWS) -> DataFrame:
    """``(doc_id, log_weight, priority, kept)`` per row of ``docs``.

    The target are the texts that ``labels`` rates 1 for quality, of which a
    sample of ``target_rows`` shapes its model; the model of raw text counts
    every document.  A Gumbel number, drawn from id and text, is added to each
    log-weight; the rows with the largest sums are a sample without
    replacement in proportion to weight, and ``keep_share`` of the rows is its
    size.  Rows equal in id and text share their draw.  Ranks come from a
    range-partitioned sort of the scores.  Without rated texts every weight is
    0 and the sample is uniform.  Texts themselves are never shuffled.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    good = F.broadcast(target_ids(labels, target_rows).withColumn("target", F.lit(True)))  # at most target_rows ids
    totals = bucket_totals(docs.select("doc_id", "text").join(good, "doc_id", "left").select("text", F.coalesce("target", F.lit(False)).alias("target")))
    ratio = log_ratio(totals) if totals[1].any() else np.zeros(totals.shape[1])
    scored = with_identity(docs, "doc_id", importance(F.col("text"), ratio).alias("log_weight")).checkpoint()  # the sort reads it twice
    uniform = (F.pmod(F.xxhash64("_id", "_hash", F.lit(seed)), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    weighed = scored.withColumn("priority", F.col("log_weight") - F.log(-F.log(uniform))).withColumn("behind", -F.col("priority"))
    ranked = assign_surrogate_keys(weighed, ["behind", "_id", "_hash"], 0, "place")
    size = scored.count()
    return ranked.select("doc_id", "log_weight", "priority", (F.col("place") <= F.ceil(F.lit(keep_share * size))).alias("kept"))
