"""Judge page captures by the URL list entries that were active when each was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """Lower-case host of a URL, without user, port and trailing dot; null where there is none."""
    host = F.lower(F.regexp_extract(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^:/?#]*)", 1))
    host = F.regexp_replace(host, r"\.+$", "")
    return F.when(host != "", host)


def url_path(url: Column) -> Column:
    """Path of a URL without query and fragment; ``/`` where it has none."""
    path = F.regexp_extract(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*(/[^?#]*)", 1)
    return F.when(path == "", "/").otherwise(path)


def list_keys(url: Column) -> Column:
    """Every list key that covers a URL: its host and parent domains, and its host with each leading folder of the path."""
    labels = F.split(url_host(url), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    folders = F.filter(F.split(url_path(url), "/"), lambda f: f != "")
    paths = F.transform(F.filter(F.sequence(F.lit(0), F.size(folders)), lambda i: i > 0), lambda i: F.concat_ws("/", url_host(url), F.array_join(F.slice(folders, F.lit(1), i), "/")))
    return F.array_distinct(F.concat(domains, paths))


def entry_key(key: Column) -> Column:
    """A list key as ``list_keys`` writes it: the host in lower case, folders as they are."""
    host = F.substring_index(key, "/", 1)
    return F.concat(F.lower(host), F.substring(key, F.length(host) + 1, F.length(key)))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``(list_key, action, valid_from, valid_to)`` from dated ``entries(list_key, action, listed_at)``.

    An entry holds until the next one of its key; the last has no end.  The
    action ``remove`` takes a key off the lists.  Of several entries with one
    date the strictest holds: block, then allow, then remove.  Repeated
    states merge into one interval, and entries without key, action or date
    are ignored.
    """
    strict = F.when(F.col("action") == "block", 2).when(F.col("action") == "allow", 1).otherwise(0)
    dated = entries.where("list_key is not null and action is not null and listed_at is not null")
    daily = dated.groupBy(entry_key(F.col("list_key")).alias("list_key"), F.col("listed_at").alias("valid_from")).agg(F.max_by("action", strict).alias("action"))
    by_key = Window.partitionBy("list_key").orderBy("valid_from")
    changed = daily.withColumn("before", F.lag("action").over(by_key)).where(~F.col("action").eqNullSafe(F.col("before"))).drop("before")
    return changed.withColumn("valid_to", F.lead("valid_from").over(by_key)).where("action <> 'remove'").select("list_key", "action", "valid_from", "valid_to")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``(page_id, url, fetched_at, list_key, action, kept)`` per row of ``captures(page_id, url, fetched_at)``.

    Of the entries active at fetch time the most specific (longest) key
    decides, and a capture is dropped when that one says block.  Captures
    without a URL, without a time or under no entry are kept, with a null
    key.  Each URL is judged once per fetch time, so repeated captures and
    frequent hosts meet the lists as few rows; adaptive execution splits what
    is still skewed in the join.
    """
    asked = captures.where("url is not null and fetched_at is not null").select("url", "fetched_at").distinct()
    keyed = asked.select("url", "fetched_at", F.explode(list_keys(F.col("url"))).alias("key"))
    active = keyed.join(validity_intervals(entries), (F.col("key") == F.col("list_key")) & (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))))
    verdicts = active.groupBy(F.col("url").alias("_url"), F.col("fetched_at").alias("_at")).agg(F.max_by(F.struct("list_key", "action"), F.struct(F.length("list_key"), F.col("list_key"))).alias("entry"))
    rows = captures.select("page_id", "url", "fetched_at")
    judged = rows.join(verdicts, (F.col("url") == F.col("_url")) & (F.col("fetched_at") == F.col("_at")), "left")
    return judged.select("page_id", "url", "fetched_at", "entry.list_key", "entry.action", (~F.col("entry.action").eqNullSafe("block")).alias("kept"))
