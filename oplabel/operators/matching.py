"""Pending keys and the regex join between request URIs and catalog patterns.

The regex join is the one CPU-heavy step.  Its cost follows distinct URIs (or
keys) times patterns, never rows, so rows are reduced to distinct values first
(with map-side partial aggregation, which also absorbs hot keys).  The catalog
is small and size-checked, and is broadcast.  Instead of testing every URI
against every pattern, both sides are bucketed by literal prefix
(``oplabel.functions.patterns``) and hash-joined on (level, prefix).  A regular
expression runs only if its literal prefix starts the URI and the longest text
that all its matches share lies in it, whether or not it has a fixed start.

The distinct URIs are explicitly dealt round-robin over all cores before the
join: the data is small in bytes but heavy in CPU, and adaptive execution would
otherwise merge it into a handful of tasks.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oplabel.functions.patterns import (
    java_pattern,
    literal_prefix,
    prefix_level,
    required_literal,
    uri_buckets,
    uri_matches,
)
from oplabel.functions.verbs import verb_to_method
from oplabel.operators.catalog import CatalogStats, validate_catalog
from oplabel.schema import KEY
from oplabel.sources.storage import write_snapshot


def work_partitions(df: DataFrame) -> int:
    """Task count for CPU-bound stages: the cluster's cores or the shuffle width."""
    spark = df.sparkSession
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle)


def is_pending(op_id: Column | str = "op_id") -> Column:
    """A row is pending while its label is NULL; the empty string is a label."""
    return (F.col(op_id) if isinstance(op_id, str) else op_id).isNull()


def pending_rows(events: DataFrame) -> DataFrame:
    return events.filter(is_pending())


def pending_uris(events: DataFrame) -> DataFrame:
    """Distinct request URIs with an unlabelled row, with their pending row count."""
    return pending_rows(events).groupBy("request_uri").agg(F.count(F.lit(1)).alias("n_pending"))


def pending_key_set(events: DataFrame) -> DataFrame:
    """Distinct (request_uri, verb) keys with at least one pending row."""
    return pending_rows(events).select(*KEY).distinct()


def pending_keys(events: DataFrame) -> DataFrame:
    """Pending keys with their pending and total row counts."""
    return (
        events.groupBy(*KEY)
        .agg(
            F.count_if(is_pending()).alias("n_pending"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .filter(F.col("n_pending") > 0)
    )


def _read_patterns(catalog: DataFrame) -> DataFrame:
    """Distinct patterns with their Java spelling and join bucket."""
    return (
        catalog.select("regexp").distinct().withColumn("jpattern", java_pattern("regexp"))
        .withColumn("lit_prefix", literal_prefix("regexp"))
        .withColumn("literal", required_literal("regexp"))
        .withColumn("level", prefix_level("lit_prefix"))
        .withColumn("prefix", F.substring("lit_prefix", F.lit(1), F.col("level")))
    )


def prepare_catalog(catalog: DataFrame) -> CatalogStats:
    """Validate a catalog for a job that matches against it many times, and store its patterns ready for the join."""
    return replace(validate_catalog(catalog), index=write_snapshot(_read_patterns(catalog), name="patterns"))


def _pattern_index(catalog: DataFrame, stats: CatalogStats) -> DataFrame:
    index = _read_patterns(catalog) if stats.index is None else stats.index
    return F.broadcast(index) if stats.broadcastable else index


def _bucketed(rows: DataFrame) -> DataFrame:
    b = F.explode(uri_buckets("request_uri")).alias("b")
    return rows.select("*", b).select("*", F.col("b.level").alias("level"), F.col("b.prefix").alias("prefix")).drop("b")


def _regex_join(rows: DataFrame, index: DataFrame, extra_keys: list[str]) -> DataFrame:
    """Rows joined with the patterns that match their request_uri."""
    on = extra_keys + ["level", "prefix"]
    joined = _bucketed(rows).join(index, on=on, how="inner")
    held = F.startswith(F.col("request_uri"), F.col("lit_prefix")) & F.contains(F.col("request_uri"), F.col("literal"))
    return joined.filter(held & uri_matches("request_uri", "jpattern")).drop("level", "prefix", "jpattern", "lit_prefix", "literal")


def match_uris(uris: DataFrame, catalog: DataFrame, stats: CatalogStats | None = None) -> DataFrame:
    """(request_uri, regexp) for every distinct URI and distinct pattern that matches it.

    ``uris`` holds distinct values in column ``request_uri``.  Method is ignored.
    """
    stats = stats or validate_catalog(catalog)
    index = _pattern_index(catalog, stats)
    # Round-robin, not by key: a hash repartition on request_uri would be merged
    # with the distinct's own shuffle, which adaptive execution then coalesces
    # into a few tasks because the URIs are few bytes.
    spread = uris.select("request_uri").repartition(work_partitions(uris))
    return _regex_join(spread, index, []).select("request_uri", "regexp")


def uri_pattern_matches(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every pending URI with each distinct pattern matching it; NULL when none does."""
    uris = pending_rows(events).select("request_uri").distinct()
    matches = match_uris(uris, catalog)
    return uris.join(matches, "request_uri", "left").select("request_uri", "regexp")


def matches_per_uri(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every pending URI with the sorted list of distinct patterns it matches."""
    return (
        uri_pattern_matches(events, catalog)
        .groupBy("request_uri")
        .agg(F.sort_array(F.collect_list("regexp")).alias("regexps"))
        .withColumn("n_matches", F.size("regexps").cast("bigint"))
    )


def match_histogram(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """How many distinct pending URIs match 0, 1, 2, ... distinct patterns."""
    uris = pending_rows(events).select("request_uri").distinct()
    per_uri = match_uris(uris, catalog).groupBy("request_uri").agg(F.count(F.lit(1)).alias("n_matches"))
    counted = uris.join(per_uri, "request_uri", "left").select(
        F.coalesce("n_matches", F.lit(0)).cast("bigint").alias("n_matches")
    )
    return counted.groupBy("n_matches").agg(F.count(F.lit(1)).alias("n_uris"))


def candidates_from_matches(keys: DataFrame, matches: DataFrame, catalog: DataFrame, stats: CatalogStats) -> DataFrame:
    """Key candidates from URI matches: equi-joins on request_uri, then on (method, regexp).

    ``keys`` holds distinct (request_uri, verb) rows; ``matches`` holds
    (request_uri, regexp) pairs from ``match_uris``.  Catalog duplicates are
    kept; keys whose verb selects no method drop out.
    """
    ops = catalog.select("method", "regexp", "id")
    ops = F.broadcast(ops) if stats.broadcastable else ops
    return (
        keys.select(*KEY, verb_to_method("verb").alias("method"))
        .filter(F.col("method").isNotNull())
        .join(matches, "request_uri", "inner")
        .join(ops, ["method", "regexp"], "inner")
        .select(*KEY, "method", "regexp", "id")
    )


def key_candidates(keys: DataFrame, catalog: DataFrame, stats: CatalogStats | None = None) -> DataFrame:
    """Catalog rows whose method fits the key's verb and whose pattern matches its URI.

    Each distinct URI is tested once against each distinct pattern, whatever the
    verbs and methods, then method and catalog rows come from equi-joins.
    """
    stats = stats or validate_catalog(catalog)
    known = keys.select(*KEY).filter(verb_to_method("verb").isNotNull())
    matches = match_uris(known.select("request_uri").distinct(), catalog, stats)
    return candidates_from_matches(known, matches, catalog, stats)


def operation_candidates(events: DataFrame, catalog: DataFrame, stats: CatalogStats | None = None) -> DataFrame:
    """Candidates of every pending key: (request_uri, verb, method, regexp, id)."""
    return key_candidates(pending_key_set(events), catalog, stats).select(*KEY, "method", "regexp", "id")
