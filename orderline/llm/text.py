"""Words as every operator here counts them: runs of anything but ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words_of(text: str | None) -> list[bytes]:
    """The words of one text as UTF-8 (``bytes.split`` splits at exactly the six ASCII white-space characters)."""
    return text.encode("utf-8", "replace").split() if text else []


def with_identity(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns`` of ``docs`` after ``_id`` and ``_hash``, which tell documents apart where ids are null or used twice."""
    return docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("_id"), F.xxhash64("text").alias("_hash"), *columns)


def id_of(text: Column, docs: DataFrame) -> Column:
    """``doc_id`` of ``docs`` from its text form, in which it passes through pandas: numbers beside nulls would lose digits there."""
    return F.when(text != "", text).cast(docs.schema["doc_id"].dataType)


def word_count(text: Column) -> Column:
    """Number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
