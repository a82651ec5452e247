"""Proposing catalog patterns for request URIs that no pattern matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oplabel.functions.verbs import verb_to_method
from oplabel.operators.matching import match_uris, pending_keys
from oplabel.sources.storage import write_snapshot

#: A path segment with more different followers than this is followed by names, not by fixed words.
MIN_NAMES = 5
ANY_NAME = "[^/?]+"
SPECIAL = r"([\\.+*?()|\[\]{}^$])"


def suggest_patterns(events: DataFrame, catalog: DataFrame, min_names: int = MIN_NAMES) -> DataFrame:
    """Patterns that would match the pending URIs without one, with the methods, URIs and rows each would serve.

    URIs with the same fixed words share a pattern.  A path segment counts as a name, such as that of a namespace, if
    many different segments follow the one before it in the log, while it follows few different ones itself: in
    ``/namespaces/a/pods`` the word ``pods`` follows every namespace, and ``a`` follows ``namespaces`` alone.  Every
    pending URI without a pattern counts for one row; ``example`` is the row's first URI.
    """
    keys = pending_keys(events).select("request_uri", "verb", "n_pending")
    matched = match_uris(keys.select("request_uri").distinct(), catalog).select("request_uri").distinct()
    keys = write_snapshot(keys.join(matched, "request_uri", "left_anti"), name="unmatched-keys")

    path = F.split(F.regexp_extract("request_uri", r"^[^?]*", 0), "/")
    segment = lambda value, i: F.struct(
        i.alias("place"), value.alias("value"), F.when(i > 0, F.get("path", i - 1)).alias("parent")
    )
    segments_of = lambda rows: rows.select("request_uri").distinct().withColumn("path", path).select(
        "request_uri", F.inline(F.transform("path", segment))
    )
    pairs = segments_of(events).filter("parent is not null and value != ''").select("parent", "value").distinct()
    many_followers = pairs.groupBy("parent").count().filter(F.col("count") > min_names)
    few_parents = pairs.groupBy("value").count().filter(F.col("count") <= min_names)
    names = pairs.join(many_followers, "parent", "left_semi").join(few_parents, "value", "left_semi")
    part = F.when(F.col("is_name"), ANY_NAME).otherwise(F.regexp_replace("value", SPECIAL, r"\\$1"))
    patterns = (
        segments_of(keys).join(names.withColumn("is_name", F.lit(True)), ["parent", "value"], "left")
        .groupBy("request_uri").agg(F.sort_array(F.collect_list(F.struct("place", part.alias("part")))).alias("parts"))
        .select("request_uri", F.concat(F.lit("^"), F.array_join("parts.part", "/"), F.lit("([?]|$)")).alias("regexp"))
    )
    return keys.join(patterns, "request_uri").groupBy("regexp").agg(
        F.sort_array(F.collect_set(verb_to_method("verb"))).alias("methods"),
        F.count_distinct("request_uri").alias("n_uris"), F.sum("n_pending").alias("n_pending"),
        F.min("request_uri").alias("example"),
    )
