"""Labelling operators: who gets which label, as new logs.

Every function returns a new log with exactly the input's rows and columns;
only ``op_id`` may differ.  Winners always come from the input as given.

* ``label_events``       - longest matching pattern per pending key; by default
  every row of a resolved key is rewritten (``overwrite``), or only NULLs (``keep``).
* ``relabel_from_scratch`` - ignore all labels and label every key again.
* ``label_key_round``    - one bounded round: the first ``n`` eligible keys.
* ``label_by_request``   - candidates pooled over the pending stages of a request.
* ``propagate_sibling_labels`` - copy labels between rows of the same key, no patterns.
* ``label_single_request`` - sibling copy, then per-request patterns, for chosen requests.
* ``sync_labels``        - what replaying the exported update script does to another copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oplabel.operators.catalog import CatalogStats, validate_catalog
from oplabel.operators.matching import operation_candidates, pending_rows
from oplabel.operators.resolve import (
    best_operation_per_key,
    best_per_group,
    replay_labels,
    sibling_labels,
)
from oplabel.operators.updates import KEEP, OVERWRITE, apply_mapping, dedupe_mapping, frequent_keys, reset_labels
from oplabel.schema import KEY
from oplabel.sources.storage import write_snapshot


def key_winners(events: DataFrame, catalog: DataFrame, stats: CatalogStats | None = None) -> DataFrame:
    """Winner of every pending key that has a candidate."""
    return best_operation_per_key(operation_candidates(events, catalog, stats))


def label_events(
    events: DataFrame,
    catalog: DataFrame,
    on_existing: str = OVERWRITE,
    stats: CatalogStats | None = None,
) -> DataFrame:
    """Label each pending key's rows with the operation of its longest matching pattern.

    ``overwrite`` rewrites every row of a resolved pending key, labelled rows
    included; ``keep`` fills only NULL labels.  Keys with no pending row, and
    pending keys with no candidate, are untouched.
    """
    stats = stats or validate_catalog(catalog)
    winners = key_winners(events, catalog, stats).select(*KEY, "op_id")
    return apply_mapping(events, winners, KEY, on_existing, in_pieces=True)


def relabel_from_scratch(events: DataFrame, catalog: DataFrame, stats: CatalogStats | None = None) -> DataFrame:
    """Every key's rows get the key's winner, or NULL; old labels play no part."""
    return label_events(reset_labels(events), catalog, OVERWRITE, stats)


def next_key_batch(events: DataFrame, catalog: DataFrame, n: int = 500, stats: CatalogStats | None = None) -> DataFrame:
    """The first ``n`` pending keys with a candidate, by (request_uri, verb), with rank and winner."""
    winners = key_winners(events, catalog, stats).select(*KEY, "op_id")
    if n < 1:
        return winners.limit(0).withColumn("rank", F.lit(None).cast("bigint")).select(*KEY, "rank", "op_id")
    top = winners.orderBy(*KEY).limit(n)
    # At most n rows, so numbering them in one partition is bounded by the parameter.
    from pyspark.sql import Window

    return top.withColumn("rank", F.row_number().over(Window.orderBy(*KEY)).cast("bigint")).select(
        *KEY, "rank", "op_id"
    )


def label_key_round(events: DataFrame, catalog: DataFrame, n: int = 500, stats: CatalogStats | None = None) -> DataFrame:
    """One bounded round: pending rows of the first ``n`` eligible keys get their winner."""
    stats = stats or validate_catalog(catalog)
    if n < 1:
        return events
    batch = key_winners(events, catalog, stats).select(*KEY, "op_id").orderBy(*KEY).limit(n)
    return apply_mapping(events, batch, KEY, KEEP)


def request_winners(events: DataFrame, catalog: DataFrame, stats: CatalogStats | None = None) -> DataFrame:
    """Winner of every request with a pending row and a candidate, pooled over its pending keys.

    The best candidate of a pool is the best of its keys' winners, so requests
    only need the per-key winners, never the full candidate lists.
    """
    winners = key_winners(events, catalog, stats).select(*KEY, F.col("op_id").alias("id"), "regexp")
    request_keys = pending_rows(events).select("audit_id", *KEY).distinct()
    pooled = request_keys.join(winners, KEY, "inner")
    return best_per_group(pooled, ["audit_id"], "regexp", "id")


def label_by_request(
    events: DataFrame, catalog: DataFrame, n: int | None = None, stats: CatalogStats | None = None
) -> DataFrame:
    """Every pending row of a request gets the best candidate of any of its pending stages.

    With ``n``, only the first ``n`` eligible requests by audit_id are filled.
    """
    stats = stats or validate_catalog(catalog)
    winners = request_winners(events, catalog, stats).select("audit_id", "op_id")
    if n is not None:
        if n < 1:
            return events
        winners = winners.orderBy("audit_id").limit(n)
    return apply_mapping(events, winners, ["audit_id"], KEEP)


def propagate_sibling_labels(events: DataFrame, frequent: DataFrame | None = None) -> DataFrame:
    """NULL labels filled with the smallest label of another row of the same key.

    ``frequent`` is what ``frequent_keys`` found, if known.
    """
    return apply_mapping(events, sibling_labels(events).select(*KEY, "op_id"), KEY, KEEP, in_pieces=True, frequent=frequent)


def label_by_request_then_propagate(events: DataFrame, catalog: DataFrame, stats: CatalogStats | None = None) -> DataFrame:
    """Per-request labelling, then sibling propagation that sees the new labels."""
    return propagate_sibling_labels(label_by_request(events, catalog, None, stats), frequent_keys(events, KEY))


def label_single_request(
    events: DataFrame, catalog: DataFrame, audit_ids: DataFrame | None = None, stats: CatalogStats | None = None
) -> DataFrame:
    """Label the chosen requests: sibling labels first, then per-request patterns.

    ``audit_ids`` has an ``audit_id`` column; without it every request is chosen.
    Siblings come from the whole log; only rows of chosen requests change.  The
    labels are found for the distinct keys of each request, so the log's rows
    are shuffled once, for the update.
    """
    stats = stats or validate_catalog(catalog)
    keys = pending_rows(events).select("audit_id", *KEY).distinct()
    if audit_ids is not None:
        keys = keys.join(audit_ids.select("audit_id").distinct(), "audit_id", "left_semi")
    step1 = write_snapshot(keys.join(sibling_labels(events).select(*KEY, "op_id"), KEY, "left"), name="request-keys")
    winners = request_winners(step1, catalog, stats).select("audit_id", F.col("op_id").alias("winner"))
    found = step1.join(winners, "audit_id", "left").select(
        *[F.col(c).alias(f"__{c}") for c in ("audit_id", *KEY)], F.coalesce("op_id", "winner").alias("__label")
    )
    # A request's label also reaches its rows without a URI or verb.
    same_key = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in KEY]
    joined = events.join(found, [F.col("audit_id") == F.col("__audit_id"), *same_key], "left")
    return joined.select(*[F.coalesce("op_id", "__label").alias(c) if c == "op_id" else F.col(c) for c in events.columns])


def sync_labels(source: DataFrame, target: DataFrame) -> DataFrame:
    """Replay of the exported script on ``target``: each key gets its greatest source label."""
    return apply_mapping(target, replay_labels(source), KEY, OVERWRITE, in_pieces=True)


def apply_label_mapping(events: DataFrame, mapping: DataFrame, on_existing: str = KEEP) -> DataFrame:
    """Apply (request_uri, verb, op_id) rows; a key mapped twice uses its greatest label."""
    return apply_mapping(events, dedupe_mapping(mapping, KEY), KEY, on_existing, in_pieces=True)
