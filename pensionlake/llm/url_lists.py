"""Evaluation of web captures against dated URL lists.

Lists change: an entry is added one day and removed on another.  The dated
changes become validity intervals, and each capture is judged by the entries
that were active when it was fetched, not by today's list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``entry``, ``list_name``, ``valid_from`` and ``valid_to`` (exclusive; null: still
    active) from dated changes ``(entry, list_name, action, changed_at)``.

    ``action`` is ``add`` or ``remove``.  Of several changes at one time the
    removal wins; repeated additions continue the interval; a removal without
    an addition does nothing.  Changes with a null entry or time are ignored.
    """
    entry = F.regexp_replace(F.lower(F.trim("entry")), r"^\*?\.|\.$", "")
    state = (changes.filter(F.col("entry").isNotNull() & F.col("changed_at").isNotNull())
             .groupBy(entry.alias("entry"), "list_name", "changed_at")
             .agg(F.min(F.lower("action") == "add").alias("active")))
    order = Window.partitionBy("entry", "list_name").orderBy("changed_at")
    turns = (state.withColumn("was", F.coalesce(F.lag("active").over(order), F.lit(False)))
             .filter(F.col("active") != F.col("was")))
    return (turns.withColumn("valid_to", F.lead("changed_at").over(order)).filter("active")
            .select("entry", "list_name", F.col("changed_at").alias("valid_from"), "valid_to"))


def url_host(url: Column) -> Column:
    """Lower-case host of a URL without user, port or closing dot; null if there is none."""
    host = F.lower(F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//(?:[^/?#@]*@)?([^/?#:@\s]+)", 1))
    return F.nullif(F.regexp_replace(host, r"\.$", ""), F.lit(""))


def _keys(url: Column, host: Column) -> Column:
    """What a list entry can name: the host, each of its parent domains, or host and path."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    path = F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//[^/?#]*(/[^?#\s]*)", 1)
    return F.array_distinct(F.concat(domains, F.array(F.concat(host, F.lower(path)))))


def judge_captures(captures: DataFrame, changes: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """The captures with ``host``, ``blocked`` and ``matches`` in one column ``verdict``.

    ``matches`` lists ``(list_name, entry, valid_from)`` of the entries active
    at the time of the fetch, sorted.  Captures without a host or a time match
    nothing.  Every capture row comes back once, with all its columns.

    A host's verdict is worked out once for each distinct host, path and
    time that a list entry touches, so a site with a third of all captures
    isn't gathered anywhere; only the entries' side is grouped.
    """
    intervals = validity_intervals(changes)
    asked = captures.select(F.col(url).alias("asked_url"), F.col(fetched_at).alias("asked_at")).distinct()
    keyed = (asked.filter(F.col("asked_at").isNotNull() & url_host(F.col("asked_url")).isNotNull())
             .select("asked_url", "asked_at", F.explode(_keys(F.col("asked_url"), url_host(F.col("asked_url")))).alias("entry")))
    active = (F.col("asked_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("asked_at") < F.col("valid_to")))
    found = (keyed.join(intervals, "entry").filter(active).groupBy("asked_url", "asked_at")
             .agg(F.sort_array(F.collect_set(F.struct("list_name", "entry", "valid_from"))).alias("found_matches")))
    joined = captures.join(found, (captures[url] == found["asked_url"]) & (captures[fetched_at] == found["asked_at"]), "left")
    none = F.array().cast(found.schema["found_matches"].dataType)
    verdict = F.struct(url_host(captures[url]).alias("host"), F.col("found_matches").isNotNull().alias("blocked"),
                       F.coalesce("found_matches", none).alias("matches"))
    return joined.select(*[captures[name] for name in captures.columns if name != "verdict"], verdict.alias("verdict"))
