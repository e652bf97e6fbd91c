"""Judges page captures by the block list that was in force when each page was fetched.

Block lists change: entries are added, dropped and added again. Their dated
changes become intervals in which an entry holds, and each capture is joined
with the entries for its address whose interval contains its day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ADDRESS = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)(?::[0-9]*)?([^?#]*)"


def listing_intervals(changes: DataFrame) -> DataFrame:
    """Intervals in which entries hold, from their dated changes.

    ``changes`` has ``entry`` (a domain, or a page without scheme and query),
    ``category``, ``changed_on`` (a date) and ``listed`` (added or dropped).
    An entry that is both added and dropped on one day holds. Rows with a null
    in any of these are passed over. Returns ``entry``, ``category``,
    ``valid_from`` and ``valid_to``, the first day on which it no longer holds, or null.
    """
    days = (changes.select(F.lower(F.trim("entry")).alias("entry"), "category", "changed_on", "listed").dropna()
            .groupBy("entry", "category", "changed_on").agg(F.max("listed").alias("listed")))
    following = F.lead("changed_on").over(Window.partitionBy("entry", "category").orderBy("changed_on"))
    return days.withColumn("valid_to", following).where("listed").select("entry", "category", F.col("changed_on").alias("valid_from"), "valid_to")


def address_keys(url: Column) -> Column:
    """What list entries may match a URL: its host, each parent domain of two or more labels, and its page."""
    url = F.lower(F.trim(url))
    host, path = F.regexp_extract(url, ADDRESS, 1), F.regexp_extract(url, ADDRESS, 2)
    labels = F.split(host, r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    return F.when(host != "", F.array_distinct(F.array_append(parents, F.concat(host, F.rtrim(path, F.lit("/"))))))


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Add to each capture the categories under which its address was listed on the day of its fetch.

    ``captures`` has ``url`` and ``fetched_on`` (a date); its other columns stay,
    but for ``blocked`` and ``categories``, which are replaced. ``categories`` is
    a sorted array, empty for captures that no entry matches, and for those
    whose URL has no host or whose date is null; ``blocked`` tells whether it holds any.
    """
    entries = listing_intervals(changes)
    # Each address and day is judged once, however often it was captured.
    probes = captures.select("url", "fetched_on").dropna().distinct().withColumn("entry", F.explode(address_keys(F.col("url"))))
    in_force = (F.col("fetched_on") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_on") < F.col("valid_to")))
    verdicts = (probes.join(entries, "entry").where(in_force)
                .groupBy("url", "fetched_on").agg(F.array_sort(F.collect_set("category")).alias("categories")))
    judged = captures.drop("blocked", "categories").join(verdicts, ["url", "fetched_on"], "left")
    own = [c for c in captures.columns if c.lower() not in ("blocked", "categories")]
    return judged.select(*own, F.col("categories").isNotNull().alias("blocked"), F.coalesce("categories", F.array().cast("array<string>")).alias("categories"))
