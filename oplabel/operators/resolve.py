"""Picking one label per group: the longest pattern, or the smallest sibling label.

Both are arg-min aggregates over a struct, so they combine map-side and a hot
key never gathers its candidate rows in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oplabel.functions.patterns import pattern_bytes
from oplabel.schema import KEY


def winner_order(regexp: str = "regexp", op_id: str = "id"):
    """Sort struct of the winner rule: longest pattern in bytes, then smaller regexp, then smaller id."""
    return F.struct(
        (-pattern_bytes(regexp)).alias("neg_bytes"),
        F.col(regexp).alias("regexp"),
        F.col(op_id).alias("op_id"),
    )


def best_per_group(candidates: DataFrame, by: Sequence[str], regexp: str = "regexp", op_id: str = "id") -> DataFrame:
    """The winning candidate of each group: (by..., op_id, regexp, pattern_bytes, n_candidates)."""
    best = F.min(winner_order(regexp, op_id)).alias("best")
    return candidates.groupBy(*by).agg(best, F.count(F.lit(1)).alias("n_candidates")).select(
        *by,
        F.col("best.op_id").alias("op_id"),
        F.col("best.regexp").alias("regexp"),
        (-F.col("best.neg_bytes")).cast("int").alias("pattern_bytes"),
        "n_candidates",
    )


def best_operation_per_key(candidates: DataFrame) -> DataFrame:
    """Winner of every key with candidates: (request_uri, verb, method, op_id, regexp, pattern_bytes, n_candidates)."""
    best = F.min(winner_order()).alias("best")
    return candidates.groupBy(*KEY).agg(
        F.min("method").alias("method"), best, F.count(F.lit(1)).alias("n_candidates")
    ).select(
        *KEY,
        "method",
        F.col("best.op_id").alias("op_id"),
        F.col("best.regexp").alias("regexp"),
        (-F.col("best.neg_bytes")).cast("int").alias("pattern_bytes"),
        "n_candidates",
    )


def sibling_labels(events: DataFrame) -> DataFrame:
    """For each key with a labelled row: its smallest label and its number of distinct labels."""
    return (
        events.filter(F.col("op_id").isNotNull())
        .groupBy(*KEY)
        .agg(F.min("op_id").alias("op_id"), F.count_distinct("op_id").alias("n_labels"))
    )


def replay_labels(events: DataFrame) -> DataFrame:
    """For each key with a labelled row: its greatest label, the one a replay of the export leaves."""
    return events.filter(F.col("op_id").isNotNull()).groupBy(*KEY).agg(F.max("op_id").alias("op_id"))
