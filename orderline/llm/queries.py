"""Jobs that apply each operator to a folder of tables, ``(spark, source_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderline.llm import importance, languages, mixing, neighbours, packing, personal_data, quality_rules, secrets, simhash, toxicity, whitening
from orderline.llm.spans import listed


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def word_tokenizer_path() -> str:
    """Vocabulary that packing uses, in the folder named by TOKENIZER_DIR."""
    return "file://" + os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; the lexicon is learned from four fifths of the labelled ones, the rest is held out."""
    docs, labels = _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    lexicon = toxicity.learn_lexicon(docs, labels.where(~held_out))
    scored = toxicity.score_toxicity(docs, lexicon)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "density")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3 in turn takes."""
    return mixing.mix_sources(_table(spark, source_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document, with cutoffs certified on the labelled ones."""
    judged = quality_rules.assess_quality(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's tokens in sequences of 4096."""
    return packing.pack_documents(_table(spark, source_dir, "documents"), word_tokenizer_path())


def quality_resample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Importance of every document for text like the well-rated one, and whether the resample keeps it."""
    return importance.resample(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def _counts(spans: Column, kinds: list[str]) -> list[Column]:
    of = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    return [of(i).alias(f"n_{kind}") for i, kind in enumerate(kinds)]


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document: counts and digest of the fixed formats, and all spans by place."""
    found, kinds = secrets.scan_secrets(_table(spark, source_dir, "documents")), secrets.KINDS
    digest = F.sha2(listed(F.col("known"), kinds), 256)
    return found.select("row.doc_id", *_counts(F.col("known"), kinds[:3]), digest.alias("base_sha256"), listed(F.col("spans"), kinds).alias("spans"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, by three-word shingles and two differing bits."""
    groups = simhash.near_duplicates(_table(spark, source_dir, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", simhash.fingerprint_text(F.col("fingerprint")).alias("fingerprint"), "component_id")


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data of every document: counts and digest of the fixed formats, and all spans, by kind."""
    found, kinds = personal_data.find_personal_data(_table(spark, source_dir, "documents")), personal_data.KINDS

    def by_kind(spans: Column) -> Column:
        turned = F.array_sort(F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))
        return listed(turned, kinds)

    return found.select("row.doc_id", *_counts(F.col("known"), kinds[:4]), F.sha2(by_kind(F.col("known")), 256).alias("base_sha256"), by_kind(F.col("spans")).alias("spans"))


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = _table(spark, source_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding along the four strongest components, each scaled to unit variance; a deviation too large for a long is null."""
    found = whitening.whiten(_table(spark, source_dir, "embeddings"), components=4)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def predicted_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of those that name one; the rest is held out."""
    docs = _table(spark, source_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    filters = languages.learn_languages(docs.where(~held_out))
    return languages.identify_languages(docs, filters).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
