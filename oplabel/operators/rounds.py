"""Bounded labelling rounds repeated until nothing changes, with coverage after each round.

A loop that labels ``n`` keys (or requests) per round and stops when a round
changes nothing always ends with the unbounded result, and which round fills
which key is fixed by the input: eligible keys are numbered once, and round
``r`` takes numbers ``(r-1)n+1`` to ``rn``.  So the whole progress table is
computed in one pass, with no loop over rounds: every eligible key gets its
round number, per-round counts are grouped by it, and the coverage after each
round is a running sum over rounds.  The winners are written once, so patterns are
matched once for both the progress table and the final log.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oplabel.operators.catalog import CatalogStats, validate_catalog
from oplabel.operators.labelling import key_winners, request_winners
from oplabel.operators.matching import is_pending, pending_rows
from oplabel.operators.ranking import global_rank, running_sum
from oplabel.operators.reports import label_coverage
from oplabel.operators.updates import KEEP, apply_mapping
from oplabel.schema import KEY
from oplabel.sources.storage import write_snapshot

NEVER = 2**62


@dataclass
class RoundsResult:
    """Final labelled log, one progress row per round, and the coverage before the first round."""

    log: DataFrame
    progress: DataFrame
    found_before: int
    not_found_before: int


def _round_of(rank: str, n: int):
    return (F.floor((F.col(rank) - 1) / n) + 1).cast("int")


def _coverage_before(events: DataFrame) -> tuple[int, int]:
    row = label_coverage(events).first()
    return int(row["found"]), int(row["not_found"])


def _progress(per_round: DataFrame, count_col: str, found: int, not_found: int) -> DataFrame:
    """Running sums of the per-round counts, turned into coverage after each round."""
    summed = running_sum(per_round, "round_no", ["new_found", "cleared"])
    return summed.select(
        F.col("round_no").cast("int").alias("round_no"),
        F.col(count_col).cast("bigint").alias(count_col),
        F.col("rows_labelled").cast("bigint").alias("rows_labelled"),
        (F.lit(found) + F.col("new_found")).cast("bigint").alias("found"),
        (F.lit(not_found) - F.col("cleared")).cast("bigint").alias("not_found"),
    )


def label_rounds_until_done(
    events: DataFrame, catalog: DataFrame, n: int = 500, stats: CatalogStats | None = None
) -> RoundsResult:
    """Bounded key rounds of ``n`` keys until done; the final log equals keep-labelling."""
    if n < 1:
        raise ValueError("a round must take at least one key")
    stats = stats or validate_catalog(catalog)
    found, not_found = _coverage_before(events)
    winners = write_snapshot(key_winners(events, catalog, stats).select(*KEY, "op_id"), name="winners")
    ranked = global_rank(winners.select(*KEY), order_by=KEY, rank_col="rank").withColumn("round_no", _round_of("rank", n))
    per_key = events.groupBy(*KEY).agg(
        F.count_if(is_pending()).alias("n_pending"),
        F.max(F.col("op_id").isNotNull().cast("int")).alias("had_label"),
    )
    per_round = (
        ranked.join(per_key, KEY, "inner")
        .groupBy("round_no")
        .agg(
            F.count(F.lit(1)).alias("keys_labelled"),
            F.sum("n_pending").alias("rows_labelled"),
            F.count_if(F.col("had_label") == 0).alias("new_found"),
            F.count(F.lit(1)).alias("cleared"),
        )
    )
    progress = _progress(per_round, "keys_labelled", found, not_found)
    log = apply_mapping(events, winners, KEY, KEEP)
    return RoundsResult(log, progress, found, not_found)


def label_request_rounds_until_done(
    events: DataFrame, catalog: DataFrame, n: int = 500, stats: CatalogStats | None = None
) -> RoundsResult:
    """Bounded per-request rounds of ``n`` requests until done; the final log equals unbounded per-request labelling."""
    if n < 1:
        raise ValueError("a round must take at least one request")
    stats = stats or validate_catalog(catalog)
    found, not_found = _coverage_before(events)
    winners = write_snapshot(request_winners(events, catalog, stats).select("audit_id", "op_id"), name="winners")
    ranked = global_rank(winners.select("audit_id"), order_by=["audit_id"], rank_col="rank").select(
        "audit_id", _round_of("rank", n).alias("round_no")
    )
    pending = pending_rows(events).select("audit_id", *KEY)
    # Every pending row with the round that fills it, NULL if its request is never filled.
    rows = pending.join(ranked, "audit_id", "left")
    requests = rows.filter(F.col("round_no").isNotNull()).groupBy("round_no").agg(
        F.count_distinct("audit_id").alias("requests_labelled"), F.count(F.lit(1)).alias("rows_labelled")
    )
    labelled_keys = events.filter(F.col("op_id").isNotNull()).select(*KEY).distinct().withColumn("had_label", F.lit(1))
    per_key = (
        rows.groupBy(*KEY)
        .agg(
            F.min("round_no").alias("first_round"),
            F.max(F.coalesce(F.col("round_no"), F.lit(NEVER))).alias("last_round"),
        )
        .join(labelled_keys, KEY, "left")
    )
    found_at = (
        per_key.filter(F.col("had_label").isNull() & F.col("first_round").isNotNull())
        .groupBy(F.col("first_round").alias("round_no"))
        .agg(F.count(F.lit(1)).alias("new_found"))
    )
    cleared_at = (
        per_key.filter(F.col("last_round") < NEVER)
        .groupBy(F.col("last_round").alias("round_no"))
        .agg(F.count(F.lit(1)).alias("cleared"))
    )
    per_round = (
        requests.join(found_at, "round_no", "left")
        .join(cleared_at, "round_no", "left")
        .select(
            "round_no",
            "requests_labelled",
            "rows_labelled",
            F.coalesce("new_found", F.lit(0)).alias("new_found"),
            F.coalesce("cleared", F.lit(0)).alias("cleared"),
        )
    )
    progress = _progress(per_round, "requests_labelled", found, not_found)
    log = apply_mapping(events, winners, ["audit_id"], KEEP)
    return RoundsResult(log, progress, found, not_found)
