"""Keyed label updates.  Each returns a new log with the same rows; only op_id may differ."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEEP = "keep"
OVERWRITE = "overwrite"
#: Frequent keys that a sketch looks for, at most; any others are joined like all keys.
MOST_FREQUENT_KEYS = 10_000


def _with_label(events: DataFrame, label: Column) -> DataFrame:
    cols = [label.alias("op_id") if c == "op_id" else F.col(c) for c in events.columns]
    return events.select(*cols)


def frequent_keys(events: DataFrame, on: Sequence[str], tasks: int | None = None) -> DataFrame:
    """(key_hash, pieces) for each key that has more rows than a task's fair share, and how many shares it has.

    ``tasks`` is the number of shuffle partitions unless given.  One pass over the key columns fills a frequent-items
    sketch.  Fewer keys can be frequent than there are tasks, so the result is small whatever the log's size.
    """
    tasks = tasks or int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    most = min(tasks, MOST_FREQUENT_KEYS)
    top = F.call_function("approx_top_k", F.xxhash64(*on), F.lit(most), F.lit(8 * most)).alias("top")
    found = events.agg(F.count("*").alias("n_rows"), top).first()
    share = max(1, found.n_rows // tasks)
    rows = [(item["item"], -(-item["count"] // share)) for item in found.top or [] if item["count"] > share]
    return events.sparkSession.createDataFrame(rows, "key_hash long, pieces int")


def join_in_pieces(events: DataFrame, mapping: DataFrame, on: Sequence[str], frequent: DataFrame | None = None) -> DataFrame:
    """``events`` left-joined with ``mapping``, the rows of frequent keys dealt over several tasks.

    Each piece of a key finds its own copy of the key's row in ``mapping``.  A row's piece follows from its values, so
    a task that runs again deals it alike.  A task holds its share of ``mapping`` in memory and lets the log's rows pass;
    sorting them would take memory, and disk, for the whole rows.  ``frequent`` is what ``frequent_keys`` found, if known.
    """
    frequent, piece = F.broadcast(frequent_keys(events, on) if frequent is None else frequent), "__piece"
    with_pieces = lambda df: df.withColumn("key_hash", F.xxhash64(*on)).join(frequent, "key_hash", "left")
    dealt = F.when(F.col("pieces").isNull(), 0).otherwise(F.pmod(F.xxhash64(*events.columns), "pieces").cast("int"))
    copies = F.explode(F.sequence(F.lit(0), F.coalesce("pieces", F.lit(1)) - 1))
    rows = with_pieces(events).select(*events.columns, dealt.alias(piece))
    labels = with_pieces(mapping).select(*mapping.columns, copies.alias(piece)).hint("shuffle_hash")
    return rows.join(labels, [*on, piece], "left").drop(piece)


def apply_mapping(
    events: DataFrame,
    mapping: DataFrame,
    on: Sequence[str],
    on_existing: str = KEEP,
    label: str = "op_id",
    where: Column | None = None,
    in_pieces: bool = False,
    frequent: DataFrame | None = None,
) -> DataFrame:
    """Set op_id from ``mapping`` (unique on ``on``) for the rows whose ``on`` columns match.

    ``keep`` fills only NULL labels; ``overwrite`` replaces every matched row's
    label.  NULL labels in the mapping never change a row.  ``where`` limits the
    rows that may change.  The join is left outer, so no row is lost or added;
    adaptive execution picks broadcast or shuffle by the mapping's real size.
    ``in_pieces`` looks for frequent keys first and deals their rows over tasks,
    for mappings that are likely too large to broadcast.  ``frequent`` names them if they are known.
    """
    if on_existing not in (KEEP, OVERWRITE):
        raise ValueError(f"on_existing must be {KEEP!r} or {OVERWRITE!r}, not {on_existing!r}")
    new = "__new_op_id"
    m = mapping.select(*on, F.col(label).alias(new))
    joined = join_in_pieces(events, m, on, frequent) if in_pieces else events.join(m, list(on), "left")
    old = F.col("op_id")
    value = F.coalesce(old, F.col(new)) if on_existing == KEEP else F.coalesce(F.col(new), old)
    if where is not None:
        value = F.when(where, value).otherwise(old)
    return _with_label(joined, value).select(*events.columns)


def dedupe_mapping(mapping: DataFrame, on: Sequence[str], label: str = "op_id") -> DataFrame:
    """One row per ``on`` value, the greatest non-NULL label, so a join never multiplies rows."""
    return mapping.filter(F.col(label).isNotNull()).groupBy(*on).agg(F.max(label).alias(label))


def reset_labels(events: DataFrame) -> DataFrame:
    """Every label set back to NULL."""
    return _with_label(events, F.lit(None).cast("string"))
