"""Filtering of captured URLs against the list entries that were active when each was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderscope.llm.storage import stored

HOST = r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@\s]+)"
AFTER_HOST = r"^\s*[^:]+://[^/?#]*([^?#]*)"
#: No name in the DNS is longer.
LONGEST_HOST = 253


def entry_intervals(changes: DataFrame) -> DataFrame:
    """Turn dated list changes into the days on which each entry was active.

    ``changes`` needs ``list_name``, ``pattern``, ``changed_on`` (date) and ``added``
    (boolean; false removes the entry). Returns ``(list_name, pattern, active_from,
    active_until)``: the first day and the first day after it, NULL if still active.

    Of several changes on one day a removal wins. Adding an active entry or removing an
    absent one has no effect. Changes with a NULL in any of the four columns are ignored.
    Patterns are compared in lower case without surrounding white space and final slash.

    Days are merged before the window, so it sees at most one row per entry and day,
    however often a change was recorded.
    """
    known = changes.select(
        "list_name", F.rtrim(F.lower(F.trim("pattern")), F.lit("/")).alias("pattern"), F.col("changed_on").cast("date"), "added"
    ).dropna()
    days = known.groupBy("list_name", "pattern", "changed_on").agg(F.min("added").alias("added"))
    of_entry = Window.partitionBy("list_name", "pattern").orderBy("changed_on")
    switched = days.withColumn("was", F.lag("added", 1, False).over(of_entry)).where("added != was")
    spans = switched.withColumn("active_until", F.lead("changed_on").over(of_entry)).where("added")
    return spans.select("list_name", "pattern", F.col("changed_on").alias("active_from"), "active_until")


def judged_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Judge every capture by the list entries active on the day it was fetched.

    ``captures`` needs ``page_id``, ``url`` and ``fetched_on`` (date); ``changes`` is
    described at :func:`entry_intervals`. A pattern is a host, which covers its
    sub-domains too, or a host with a path, which covers exactly that page whatever its
    scheme, query, fragment or final slash. Case is ignored.

    Returns one row per capture: ``page_id``, ``url``, ``fetched_on``, ``host``,
    ``blocked`` and ``lists`` (sorted names of the lists that block it). A capture without
    a day, or whose URL is NULL or names no valid host, is on no list. Other columns are
    ignored; repeated rows are judged alike; an empty table gives an empty result.

    Captures of the same address on the same day are judged once.
    """
    entries = stored(entry_intervals(changes), "list-intervals")
    addresses = captures.select("page_id", "url", F.col("fetched_on").cast("date").alias("fetched_on"))
    addresses = addresses.withColumn("host", _host(F.col("url"))).withColumn("page", _page(F.col("url"), F.col("host")))
    distinct = addresses.where("host IS NOT NULL AND fetched_on IS NOT NULL").select("host", "page", "fetched_on").distinct()
    patterns = distinct.withColumn("pattern", F.explode(F.array_distinct(F.array_append(_domains(F.col("host")), F.col("page")))))
    active = (F.col("fetched_on") >= F.col("active_from")) & (
        F.col("active_until").isNull() | (F.col("fetched_on") < F.col("active_until"))
    )
    hits = patterns.join(entries, "pattern").where(active)
    lists = stored(hits.groupBy("page", "fetched_on").agg(F.sort_array(F.collect_set("list_name")).alias("lists")), "listed-pages")
    none = F.array().cast("array<string>")
    return addresses.join(lists, ["page", "fetched_on"], "left").select(
        "page_id", "url", "fetched_on", "host", F.col("lists").isNotNull().alias("blocked"), F.coalesce("lists", none).alias("lists")
    )


def _host(url: Column) -> Column:
    host = F.rtrim(F.lower(F.regexp_extract(url, HOST, 1)), F.lit("."))
    return F.when(F.length(host).between(1, LONGEST_HOST), host)


def _page(url: Column, host: Column) -> Column:
    """Host and path; the host alone for its front page."""
    return F.concat(host, F.rtrim(F.lower(F.regexp_extract(url, AFTER_HOST, 1)), F.lit("/")))


def _domains(host: Column) -> Column:
    """The host and all domains above it: ``a.b.org``, ``b.org``, ``org``."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))
