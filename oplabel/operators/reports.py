"""Match-quality and coverage reports.

Each report is a table.  Reports that need both "did the URI match anything"
and "which operations fit the key" run the regex join once, over distinct
pending URIs, and derive key candidates from it with equi-joins: the method is
an equality and the catalog lookup is a broadcast hash join on
(method, regexp).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oplabel.functions.keys import concat_key
from oplabel.functions.patterns import pattern_bytes
from oplabel.functions.verbs import verb_to_method
from oplabel.operators.catalog import CatalogStats, validate_catalog
from oplabel.operators.matching import (
    candidates_from_matches,
    is_pending,
    key_candidates,
    match_uris,
    pending_keys,
    pending_rows,
)
from oplabel.operators.resolve import best_operation_per_key, sibling_labels
from oplabel.schema import KEY
from oplabel.sources.storage import write_snapshot

STATUSES = ("no_pattern", "unknown_verb", "no_operation", "ambiguous", "unique")


@dataclass
class KeyAnalysis:
    """Pending keys with everything the key reports need, from one regex join."""

    keys: DataFrame  # request_uri, verb, n_pending, n_rows, method
    matches: DataFrame  # request_uri, regexp: distinct pending URIs x matching distinct patterns
    candidates: DataFrame  # request_uri, verb, method, regexp, id
    winners: DataFrame  # best_operation_per_key


def analyse_keys(events: DataFrame, catalog: DataFrame, stats: CatalogStats | None = None) -> KeyAnalysis:
    stats = stats or validate_catalog(catalog)
    keys = pending_keys(events).withColumn("method", verb_to_method("verb"))
    uris = pending_rows(events).select("request_uri").distinct()
    matches = write_snapshot(match_uris(uris, catalog, stats), name="uri-matches")  # read several times, matched once
    candidates = candidates_from_matches(keys.select(*KEY), matches, catalog, stats)
    return KeyAnalysis(keys, matches, candidates, best_operation_per_key(candidates))


def key_status_detail(events: DataFrame, catalog: DataFrame, analysis: KeyAnalysis | None = None) -> DataFrame:
    """Every pending key with its status, winner, pending rows and method."""
    a = analysis or analyse_keys(events, catalog)
    matched = a.matches.select("request_uri").distinct().withColumn("uri_matched", F.lit(True))
    w = a.winners.select(*KEY, "op_id", "n_candidates")
    joined = a.keys.join(matched, "request_uri", "left").join(w, KEY, "left")
    status = (
        F.when(F.col("uri_matched").isNull(), F.lit("no_pattern"))
        .when(F.col("method").isNull(), F.lit("unknown_verb"))
        .when(F.col("n_candidates").isNull(), F.lit("no_operation"))
        .when(F.col("n_candidates") > 1, F.lit("ambiguous"))
        .otherwise(F.lit("unique"))
    )
    return joined.select(*KEY, status.alias("status"), "op_id", "n_pending", "method")


def key_status(events: DataFrame, catalog: DataFrame, analysis: KeyAnalysis | None = None) -> DataFrame:
    """Every pending key with why it can or cannot be labelled, and its winner if any.

    Statuses, first that applies: ``no_pattern`` (the URI matches no pattern),
    ``unknown_verb`` (the verb selects no method), ``no_operation`` (no
    candidate), ``ambiguous`` (several candidate rows) and ``unique``.
    """
    return key_status_detail(events, catalog, analysis).select(*KEY, "status", "op_id")


def key_status_counts(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pending keys and pending rows per status."""
    return key_status_detail(events, catalog).groupBy("status").agg(
        F.count(F.lit(1)).alias("n_keys"), F.sum("n_pending").cast("bigint").alias("n_pending")
    )


def match_histogram_by_method(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pending URIs per method of their verbs and number of matching patterns, and how many lack one of that method.

    A URI counts once per method, however many of its verbs select it.  Verbs without a method give NULL.
    """
    a = analyse_keys(events, catalog)
    pairs = a.keys.select("request_uri", "method").distinct()
    matched = a.matches.groupBy("request_uri").agg(F.count_distinct("regexp").alias("n_matches"))
    covered = a.candidates.select("request_uri", "method").distinct().withColumn("covered", F.lit(1))
    return (
        pairs.join(matched, "request_uri", "left").join(covered, ["request_uri", "method"], "left")
        .groupBy("method", F.coalesce("n_matches", F.lit(0)).cast("bigint").alias("n_matches"))
        .agg(F.count("*").alias("n_uris"), F.count_if(F.col("covered").isNull()).alias("n_uncovered"))
    )


def unmatched_uris(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pending URIs that no pattern of any method matches, with their pending rows and verbs."""
    uris = pending_rows(events).groupBy("request_uri").agg(
        F.count(F.lit(1)).alias("n_pending"), F.sort_array(F.collect_set("verb")).alias("verbs")
    )
    matched = match_uris(uris.select("request_uri"), catalog).select("request_uri").distinct()
    return uris.join(matched, "request_uri", "left_anti")


def unknown_verbs(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pending keys whose URI matched some pattern but whose verb selects no method."""
    return key_status_detail(events, catalog).filter(F.col("status") == "unknown_verb").select(*KEY, "n_pending")


def keys_without_operation(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pending keys that matched and have a method, but no matching pattern of that method."""
    a = analyse_keys(events, catalog)
    per_uri = a.matches.groupBy("request_uri").agg(F.sort_array(F.collect_list("regexp")).alias("regexps"))
    return (
        key_status_detail(events, catalog, a)
        .filter(F.col("status") == "no_operation")
        .join(per_uri, "request_uri", "inner")
        .select(*KEY, "method", "regexps")
    )


def duplicate_operations(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Candidate (method, regexp) pairs of a pending key held by several catalog rows."""
    c = analyse_keys(events, catalog).candidates
    return (
        c.groupBy(*KEY, "method", "regexp")
        .agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("id")).alias("ids"))
        .filter(F.col("n") > 1)
        .select(*KEY, "method", "regexp", "ids")
    )


def ambiguous_keys(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pending keys with more than one candidate row, with all candidate ids and the winner."""
    a = analyse_keys(events, catalog)
    ids = a.candidates.groupBy(*KEY).agg(F.sort_array(F.collect_list("id")).alias("ids"))
    return (
        a.winners.filter(F.col("n_candidates") > 1)
        .join(ids, KEY, "inner")
        .select(*KEY, "method", "ids", "op_id", "regexp", "pattern_bytes")
    )


def explain_candidates(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every candidate ranked within its key by the winner rule, with the key's winner."""
    c = analyse_keys(events, catalog).candidates.withColumn("pattern_bytes", pattern_bytes("regexp"))
    order = Window.partitionBy(*KEY).orderBy(F.col("pattern_bytes").desc(), "regexp", "id")
    return c.withColumn("rank", F.row_number().over(order)).withColumn(
        "winner", F.first("id").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    ).select(*KEY, "method", "regexp", "id", "pattern_bytes", F.col("rank").cast("int").alias("rank"), "winner")


def shadowed_operations(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Which longer pattern takes how many keys from each (method, regexp) of the catalog.

    Every key of the log counts once, labelled or not.  A pair with ``n_won`` 0 labels nothing.  ``always_beaten`` tells
    that the rival fits every key that the pair fits, so the pair can't win while the rival is there.
    """
    pair = ["method", "regexp"]
    keys = events.select(*KEY).distinct()
    operations = catalog.select(*pair).distinct()
    fits = key_candidates(keys, operations.withColumn("id", F.lit(""))).select(*KEY, *pair)
    fits = write_snapshot(fits, name="fits")
    won = best_operation_per_key(fits.withColumn("id", F.lit(""))).select(*KEY, F.col("regexp").alias("rival"))
    lost = fits.join(won, KEY).groupBy(*pair, "rival").agg(F.count("*").alias("n_lost"))
    wins = lost.filter("regexp = rival").select(*pair, F.col("n_lost").alias("n_won"))
    totals = lost.groupBy(*pair).agg(F.sum("n_lost").alias("n_keys")).join(wins, pair, "left")
    rivals = write_snapshot(lost.filter("regexp != rival"), name="rivals")
    # Containment: of the keys that a pair fits, those that its rival fits too, whoever wins them.
    both = (
        fits.join(rivals.select(*pair, "rival"), pair)
        .join(fits.withColumnRenamed("regexp", "rival"), [*KEY, "method", "rival"], "left_semi")
        .groupBy(*pair, "rival").agg(F.count("*").alias("n_both"))
    )
    ids = catalog.groupBy(*pair).agg(F.sort_array(F.collect_set("id")).alias("ids"))
    return rivals.join(totals, pair).join(both, [*pair, "rival"]).join(ids, pair).select(
        *pair, "rival", "ids", "n_keys", F.coalesce("n_won", F.lit(0).cast("long")).alias("n_won"), "n_lost",
        (F.col("n_both") == F.col("n_keys")).alias("always_beaten"),
    )


def preview_by_request(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct (audit_id, candidate id) pairs over each request's pending keys; nothing is changed."""
    c = analyse_keys(events, catalog).candidates.select(*KEY, "id").distinct()
    req = pending_rows(events).select("audit_id", *KEY).distinct()
    return req.join(c, KEY, "inner").select("audit_id", "id").distinct()


def label_coverage(events: DataFrame, concat: bool = False) -> DataFrame:
    """Distinct keys with a labelled row (found) and with an unlabelled row (not_found).

    With ``concat`` the key is URI and verb glued into one string, so distinct
    pairs may collide, as in the legacy progress loop.
    """
    key = [concat_key().alias("k")] if concat else [F.col(c) for c in KEY]
    per_key = events.groupBy(*key).agg(
        F.max(F.col("op_id").isNotNull().cast("int")).alias("has_label"),
        F.max(is_pending().cast("int")).alias("has_pending"),
    )
    return per_key.agg(
        F.sum("has_label").cast("bigint").alias("found"), F.sum("has_pending").cast("bigint").alias("not_found")
    ).select(F.coalesce("found", F.lit(0)).alias("found"), F.coalesce("not_found", F.lit(0)).alias("not_found"))


def verb_methods(events: DataFrame) -> DataFrame:
    """Every verb of the log with the method it selects and its row count."""
    return events.groupBy("verb").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "verb", verb_to_method("verb").alias("method"), "n_rows"
    )


def estimate_match_work(events: DataFrame, catalog: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Size of the regex join before running it: approximate distinct pending URIs times patterns.

    Both counts come from one aggregate over the pending URIs and the catalog
    patterns side by side; the URI count is a HyperLogLog++ sketch, so its cost
    does not grow with the number of distinct URIs.
    """
    uris = pending_rows(events).select(F.col("request_uri").alias("value"), F.lit(True).alias("is_uri"))
    patterns = catalog.select(F.col("regexp").alias("value"), F.lit(False).alias("is_uri"))
    counted = uris.unionByName(patterns).agg(
        F.approx_count_distinct(F.when(F.col("is_uri"), F.col("value")), rsd).cast("double").alias("n_uris"),
        F.count_distinct(F.when(~F.col("is_uri"), F.col("value"))).cast("double").alias("n_patterns"),
    )
    return counted.select("n_uris", "n_patterns", (F.col("n_uris") * F.col("n_patterns")).alias("n_tests"))


def conflicting_labels(events: DataFrame) -> DataFrame:
    """Keys carrying two or more distinct labels, with the label a replay would leave."""
    return (
        events.groupBy(*KEY)
        .agg(
            F.sort_array(F.collect_set("op_id")).alias("labels"),
            F.max("op_id").alias("replay_label"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .filter(F.size("labels") >= 2)
    )


def updatable_rows(events: DataFrame, catalog: DataFrame, stats: CatalogStats | None = None) -> DataFrame:
    """Dry run: pending rows that pattern labelling or sibling propagation would fill."""
    from oplabel.operators.labelling import key_winners

    by_pattern = key_winners(events, catalog, stats).select(*KEY, F.lit(True).alias("via_pattern"))
    by_sibling = sibling_labels(events).select(*KEY, F.lit(True).alias("via_sibling"))
    rows = pending_rows(events).select("audit_id", "stage", *KEY)
    return (
        rows.join(by_pattern, KEY, "left")
        .join(by_sibling, KEY, "left")
        .select(
            "audit_id", "stage", *KEY,
            F.coalesce("via_pattern", F.lit(False)).alias("via_pattern"),
            F.coalesce("via_sibling", F.lit(False)).alias("via_sibling"),
        )
        .filter(F.col("via_pattern") | F.col("via_sibling"))
    )


def label_changes(events: DataFrame, catalog: DataFrame, stats: CatalogStats | None = None) -> DataFrame:
    """Rows whose label a run of the overwrite labelling changes, with old and new label."""
    from oplabel.operators.labelling import key_winners

    w = key_winners(events, catalog, stats).select(*KEY, F.col("op_id").alias("new_op_id"))
    return (
        events.join(w, KEY, "inner")
        .filter(~F.col("op_id").eqNullSafe(F.col("new_op_id")))
        .select("audit_id", "stage", *KEY, F.col("op_id").alias("old_op_id"), "new_op_id")
    )


def run_summary(events: DataFrame, catalog: DataFrame, stats: CatalogStats | None = None) -> DataFrame:
    """Totals of one overwrite labelling run: URIs, patterns, rows written and rows changed.

    One pass over the log joined with the key winners gives all three row
    totals; the pattern count comes from the catalog check.
    """
    from oplabel.operators.labelling import key_winners

    stats = stats or validate_catalog(catalog)
    w = key_winners(events, catalog, stats).select(*KEY, F.col("op_id").alias("new_op_id"))
    written = F.col("new_op_id").isNotNull()
    return (
        events.select(*KEY, "op_id")
        .join(w, KEY, "left")
        .agg(
            F.count_distinct(F.when(is_pending(), F.col("request_uri"))).alias("n_uris"),
            F.count_if(written).alias("n_updated"),
            F.count_if(written & ~F.col("op_id").eqNullSafe(F.col("new_op_id"))).alias("n_changed"),
        )
        .select("n_uris", F.lit(stats.n_patterns).cast("bigint").alias("n_patterns"), "n_updated", "n_changed")
    )


def events_per_operation(labelled: DataFrame) -> DataFrame:
    """Rows, requests and keys per label of a labelled log; NULL is a group of its own."""
    return labelled.groupBy("op_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("audit_id").alias("n_requests"),
        F.count_distinct(*KEY).alias("n_keys"),
    )


def operations_never_hit(labelled: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog ids that no row of a labelled log carries, with their methods."""
    used = labelled.filter(F.col("op_id").isNotNull()).select(F.col("op_id").alias("id")).distinct()
    ids = catalog.groupBy("id").agg(F.sort_array(F.collect_set("method")).alias("methods"))
    return ids.join(used, "id", "left_anti")


def operations_per_testrun(labelled: DataFrame) -> DataFrame:
    """Rows, labelled rows and distinct labels per test run; NULL is a group of its own."""
    return labelled.groupBy("testrun_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("op_id").alias("n_labelled"),
        F.count_distinct("op_id").alias("n_operations"),
    )
