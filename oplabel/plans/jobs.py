"""Whole jobs over a folder of tables, one function per job.

Every job takes a SparkSession and the folder holding the Parquet tables
(``api_operations``, ``audit_events``, ``audit_stream``, ``event_dump``,
``operation_dump``), runs the operators, and returns its result as a
DataFrame.  Jobs that produce a new log write it as a new table snapshot under
the session's checkpoint folder and return the snapshot, never touching their
input.  Side reports (match histogram, run totals, load counts, rejected
lines, pattern problems) are logged and, when a ``reports`` dict is passed,
stored in it under their names.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from oplabel.operators import coverage, daily_coverage, export, labelling, matching, reports, usage
from oplabel.operators.catalog import (
    CatalogStats,
    catalog_duplicate_patterns as _catalog_duplicate_patterns,
    distinct_patterns as _distinct_patterns,
    pattern_problems,
    re2_valid,
    validate_catalog,
)
from oplabel.operators.key_table import KeyTable
from oplabel.operators.resolve import best_operation_per_key as _best_operation_per_key
from oplabel.operators.resolve import sibling_labels as _sibling_labels
from oplabel.operators.rounds import label_request_rounds_until_done as _request_rounds
from oplabel.operators.rounds import label_rounds_until_done as _key_rounds
from oplabel.operators.suggest import suggest_patterns as _suggest_patterns
from oplabel.operators.updates import KEEP, OVERWRITE, apply_mapping, join_in_pieces, reset_labels as _reset_labels
from oplabel.schema import CATALOG_COLUMNS, EVENT_COLUMNS, EVENT_SCHEMA, KEY, TIMESTAMP_COLUMNS
from oplabel.sources import dump
from oplabel.sources.database import read_database, uuid_range_bounds, write_labels_database
from oplabel.sources.storage import new_path, write_snapshot
from oplabel.sources.tables import (
    read_catalog,
    read_catalog_dump,
    read_event_dump,
    read_events,
    read_stream_table,
    table_path,
)
from oplabel.streaming import jobs as streams
from oplabel.streaming import requests as request_streams
from oplabel.streaming import running_counts

log = logging.getLogger(__name__)


def _report(reports: dict | None, name: str, value) -> None:
    """Log a number or a path; write a table and log where.  ``reports`` gets the number, path or written table."""
    if isinstance(value, DataFrame):
        path = new_path(value.sparkSession, name)
        log.info("%s: %s", name, path)
        value = write_snapshot(value, path)
    else:
        log.info("%s: %s", name, value)
    if reports is not None:
        reports[name] = value


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_events(spark, tables_dir), read_catalog(spark, tables_dir)


def _snapshot(df: DataFrame, name: str) -> DataFrame:
    return write_snapshot(df, name=name)


# --- the labelling run ------------------------------------------------------


class LabelRun:
    """One labelling run's shared work: the regex join over distinct pending URIs, done once.

    The URI matches are written as a snapshot, so the histogram, the
    candidates, the winners and the run totals all read the same result
    instead of repeating the regex join.
    """

    def __init__(self, events: DataFrame, catalog: DataFrame, stats: CatalogStats | None = None):
        self.events = events
        self.catalog = catalog
        self.stats = stats or validate_catalog(catalog)
        self.uris = matching.pending_rows(events).select("request_uri").distinct()
        self.matches = _snapshot(matching.match_uris(self.uris, catalog, self.stats), "uri-matches")
        keys = matching.pending_key_set(events)
        self.candidates = matching.candidates_from_matches(keys, self.matches, catalog, self.stats)
        self.winners = _snapshot(_best_operation_per_key(self.candidates), "winners")

    def histogram(self) -> DataFrame:
        per_uri = self.matches.groupBy("request_uri").agg(F.count(F.lit(1)).alias("n_matches"))
        counted = self.uris.join(per_uri, "request_uri", "left").select(
            F.coalesce("n_matches", F.lit(0)).cast("bigint").alias("n_matches")
        )
        return counted.groupBy("n_matches").agg(F.count(F.lit(1)).alias("n_uris"))

    def write_overwritten(self) -> tuple[DataFrame, DataFrame]:
        """The log with every row of the resolved keys rewritten, as a table, and the totals collected while it was written."""
        winners = self.winners.select(*KEY, F.col("op_id").alias("new_op_id"))
        new, totals = F.col("new_op_id"), Observation("run totals")
        joined = join_in_pieces(self.events, winners, KEY).observe(
            totals, F.count_if(new.isNotNull()).alias("n_updated"),
            F.count_if(new.isNotNull() & ~F.col("op_id").eqNullSafe(new)).alias("n_changed"),
        )
        label = F.coalesce(new, "op_id").alias("op_id")
        log = _snapshot(joined.select(*[label if c == "op_id" else c for c in self.events.columns]), "labelled-log")
        summary = self.uris.agg(F.count("request_uri").alias("n_uris")).select(
            "n_uris", *[F.lit(n).cast("bigint").alias(name) for name, n in (("n_patterns", self.stats.n_patterns), *totals.get.items())]
        )
        return log, summary

    def labelled(self, on_existing: str = OVERWRITE) -> DataFrame:
        return apply_mapping(self.events, self.winners.select(*KEY, "op_id"), KEY, on_existing, in_pieces=True)


def _label_log(events: DataFrame, catalog: DataFrame, reports: dict | None) -> DataFrame:
    run = LabelRun(events, catalog)
    _report(reports, "match_histogram", run.histogram())
    log, summary = run.write_overwritten()
    _report(reports, "run_summary", summary)
    return log


def label_events(spark: SparkSession, tables_dir: str, reports: dict | None = None) -> DataFrame:
    """Label the log by longest matching pattern, rewriting every row of each resolved pending key."""
    events, catalog = _inputs(spark, tables_dir)
    return _label_log(events, catalog, reports)


def label_events_keep(spark: SparkSession, tables_dir: str, reports: dict | None = None) -> DataFrame:
    """Fill only missing labels with the winner of the row's key."""
    events, catalog = _inputs(spark, tables_dir)
    return _snapshot(LabelRun(events, catalog).labelled(KEEP), "labelled-log")


def relabel_from_scratch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clear every label and label the whole log again."""
    events, catalog = _inputs(spark, tables_dir)
    return _snapshot(labelling.relabel_from_scratch(events, catalog), "relabelled-log")


def label_key_round(spark: SparkSession, tables_dir: str, n: int = 500, reports: dict | None = None) -> DataFrame:
    """One bounded round filling the pending rows of the first ``n`` eligible keys."""
    events, catalog = _inputs(spark, tables_dir)
    out = _snapshot(labelling.label_key_round(events, catalog, n), "key-round-log")
    changed = out.join(events.select("audit_id", "stage", F.col("op_id").alias("__old")), ["audit_id", "stage"])
    _report(reports, "rows_changed", changed.filter(~F.col("op_id").eqNullSafe(F.col("__old"))).count())
    return out


def label_by_request(spark: SparkSession, tables_dir: str, n: int | None = None) -> DataFrame:
    """Fill the pending rows of each request with the best candidate of any of its pending stages."""
    events, catalog = _inputs(spark, tables_dir)
    return _snapshot(labelling.label_by_request(events, catalog, n), "request-labelled-log")


def propagate_sibling_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill missing labels from other rows of the same key, without patterns."""
    return _snapshot(labelling.propagate_sibling_labels(read_events(spark, tables_dir)), "propagated-log")


def label_single_request(spark: SparkSession, tables_dir: str, audit_ids: DataFrame | None = None) -> DataFrame:
    """Sibling labels first, then per-request patterns, for the chosen requests.

    Without ``audit_ids`` every request with a pending row is chosen.
    """
    events, catalog = _inputs(spark, tables_dir)
    return _snapshot(labelling.label_single_request(events, catalog, audit_ids), "single-request-log")


def reset_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set every label back to NULL."""
    return _snapshot(_reset_labels(read_events(spark, tables_dir)), "reset-log")


def label_by_request_then_propagate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-request labelling, then sibling propagation that sees the new labels."""
    events, catalog = _inputs(spark, tables_dir)
    return _snapshot(labelling.label_by_request_then_propagate(events, catalog), "request-propagated-log")


def label_rounds_until_done(spark: SparkSession, tables_dir: str, n: int = 500, reports: dict | None = None) -> DataFrame:
    """Bounded key rounds until nothing changes; returns one coverage row per round."""
    events, catalog = _inputs(spark, tables_dir)
    result = _key_rounds(events, catalog, n)
    _report(reports, "coverage_before", {"found": result.found_before, "not_found": result.not_found_before})
    if reports is not None:
        reports["final_log"] = _snapshot(result.log, "rounds-log")
    return result.progress


def label_request_rounds_until_done(
    spark: SparkSession, tables_dir: str, n: int = 500, reports: dict | None = None
) -> DataFrame:
    """Bounded per-request rounds until nothing changes; returns one coverage row per round."""
    events, catalog = _inputs(spark, tables_dir)
    result = _request_rounds(events, catalog, n)
    _report(reports, "coverage_before", {"found": result.found_before, "not_found": result.not_found_before})
    if reports is not None:
        reports["final_log"] = _snapshot(result.log, "request-rounds-log")
    return result.progress


# --- keys, matches and candidates ------------------------------------------


def verb_methods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.verb_methods(read_events(spark, tables_dir))


def pending_uris(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matching.pending_uris(read_events(spark, tables_dir))


def distinct_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _distinct_patterns(read_catalog(spark, tables_dir))


def pending_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matching.pending_keys(read_events(spark, tables_dir))


def uri_pattern_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matching.uri_pattern_matches(*_inputs(spark, tables_dir))


def matches_per_uri(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matching.matches_per_uri(*_inputs(spark, tables_dir))


def match_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matching.match_histogram(*_inputs(spark, tables_dir))


def operation_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matching.operation_candidates(*_inputs(spark, tables_dir))


def best_operation_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labelling.key_winners(*_inputs(spark, tables_dir))


def sibling_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sibling_labels(read_events(spark, tables_dir))


def next_key_batch(spark: SparkSession, tables_dir: str, n: int = 500) -> DataFrame:
    return labelling.next_key_batch(*_inputs(spark, tables_dir), n=n)


# --- match-quality and coverage reports --------------------------------------


def unmatched_uris(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.unmatched_uris(*_inputs(spark, tables_dir))


def unknown_verbs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.unknown_verbs(*_inputs(spark, tables_dir))


def keys_without_operation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.keys_without_operation(*_inputs(spark, tables_dir))


def duplicate_operations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.duplicate_operations(*_inputs(spark, tables_dir))


def ambiguous_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.ambiguous_keys(*_inputs(spark, tables_dir))


def explain_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.explain_candidates(*_inputs(spark, tables_dir))


def shadowed_operations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.shadowed_operations(*_inputs(spark, tables_dir))


def preview_by_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.preview_by_request(*_inputs(spark, tables_dir))


def key_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.key_status(*_inputs(spark, tables_dir))


def key_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.key_status_counts(*_inputs(spark, tables_dir))


def label_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.label_coverage(read_events(spark, tables_dir))


def label_coverage_concat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.label_coverage(read_events(spark, tables_dir), concat=True)


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.run_summary(*_inputs(spark, tables_dir))


def updatable_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.updatable_rows(*_inputs(spark, tables_dir))


def conflicting_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.conflicting_labels(read_events(spark, tables_dir))


def label_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.label_changes(*_inputs(spark, tables_dir))


def estimate_match_work(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.estimate_match_work(*_inputs(spark, tables_dir))


def catalog_duplicate_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _catalog_duplicate_patterns(read_catalog(spark, tables_dir))


def _labels_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled log for counting: nothing is written, so only the columns that a report reads are scanned."""
    return LabelRun(*_inputs(spark, tables_dir)).labelled(OVERWRITE)


def match_histogram_by_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.match_histogram_by_method(*_inputs(spark, tables_dir))


def events_per_operation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.events_per_operation(_labels_only(spark, tables_dir))


def operations_never_hit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.operations_never_hit(_labels_only(spark, tables_dir), read_catalog(spark, tables_dir))


def operations_per_testrun(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.operations_per_testrun(_labels_only(spark, tables_dir))


def coverage_by_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage.coverage_by_kind(_labels_only(spark, tables_dir), read_catalog(spark, tables_dir))


def operation_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage.operation_latency(_labels_only(spark, tables_dir))


def testrun_coverage_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage.testrun_coverage_changes(_labels_only(spark, tables_dir), read_catalog(spark, tables_dir))


def rank_tests_by_new_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage.rank_tests_by_new_coverage(_labels_only(spark, tables_dir), read_catalog(spark, tables_dir))


def untested_operations_in_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.untested_operations_in_use(_labels_only(spark, tables_dir), read_catalog(spark, tables_dir))


def field_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.field_coverage(_labels_only(spark, tables_dir))


def coverage_of_last_days(spark: SparkSession, tables_dir: str, reports: dict | None = None) -> DataFrame:
    """Label coverage of the last day, week and four weeks before each day, from a stored summary per day."""
    summaries = _snapshot(daily_coverage.daily_summaries(read_events(spark, tables_dir)), "daily-summaries")
    if reports is not None:
        reports["daily_summaries"] = summaries
    return daily_coverage.coverage_of_last_days(summaries)


def suggest_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _suggest_patterns(*_inputs(spark, tables_dir))


# --- export and replay -------------------------------------------------------


def label_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export.label_mapping(read_events(spark, tables_dir))


def assigned_operations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export.assigned_operations(read_events(spark, tables_dir))


def chunked_mapping(spark: SparkSession, tables_dir: str, size: int = export.CHUNK_SIZE) -> DataFrame:
    return export.chunk_mapping(export.label_mapping(read_events(spark, tables_dir)), size)


def write_script(statements: DataFrame, path: str | None = None) -> str:
    """Write the statements as text, one per line, in (op_id, chunk) order; returns the folder.

    A global sort range-partitions the statements, so part files in name order
    hold the script in order.
    """
    path = path or new_path(statements.sparkSession, "update-script")
    statements.orderBy("op_id", "chunk").select(F.col("statement").alias("line")).write.mode(
        "errorifexists"
    ).text(path)
    return path


def _script_of(labelled: DataFrame, reports: dict | None) -> DataFrame:
    statements = export.update_statements(labelled)
    _report(reports, "script_path", write_script(statements))
    return statements


def export_update_script(spark: SparkSession, tables_dir: str, reports: dict | None = None) -> DataFrame:
    """Batched UPDATE statements for the log's labels, written as a script."""
    return _script_of(read_events(spark, tables_dir), reports)


def _restore(lines: DataFrame, spec: dump.DumpSpec, table: str, reports: dict | None) -> tuple[DataFrame, DataFrame]:
    """Decode a dump's lines once, write the accepted rows as a typed table, and set the rejected lines aside.

    Returns the decoded lines and the restored table.
    """
    stored = dump.decode_lines(lines, spec).withColumn("row_id", F.monotonically_increasing_id())
    decoded = dump.mark_stored_lines(_snapshot(stored, f"decoded-{table}"), spec)
    _report(reports, f"rejected_{table}", dump.rejected_lines(decoded))
    return decoded, _snapshot(dump.accepted_rows(decoded, spec), f"restored-{table}")


def restore_dump_files(spark: SparkSession, log_path: str, catalog_path: str, reports: dict | None = None) -> DataFrame:
    """Restore the log and the catalog from text dump files, and count each file's lines by what became of them."""
    counts = []
    for table, spec, path in (("audit_events", dump.EVENT_DUMP, log_path), ("api_operations", dump.CATALOG_DUMP, catalog_path)):
        lines = dump.read_dump_text(spark, path)
        decoded, restored = _restore(lines, spec, table, reports)
        if reports is not None:
            reports[f"restored_{table}"] = restored
        counts.append(dump.line_outcomes(lines, decoded).select(F.lit(table).alias("table_name"), "outcome", "n_lines"))
    return counts[0].unionByName(counts[1])


def clone_audit_log(
    spark: SparkSession, tables_dir: str, reports: dict | None = None, dump_path: str | None = None
) -> DataFrame:
    """Restore the dumped log: accepted rows as a typed snapshot; rejected lines quarantined.

    The dump is the table of lines in ``tables_dir``, or the text files at ``dump_path`` if given.
    """
    lines = dump.read_dump_text(spark, dump_path) if dump_path else read_event_dump(spark, tables_dir)
    decoded, restored = _restore(lines, dump.EVENT_DUMP, "audit_events", reports)
    _report(reports, "load_counts", dump.load_summary(decoded))
    return restored


def clone_audit_log_from_dump(
    spark: SparkSession, tables_dir: str, reports: dict | None = None, dump_path: str | None = None
) -> DataFrame:
    return clone_audit_log(spark, tables_dir, reports, dump_path)


def rejected_dump_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dump.rejected_lines(dump.decode_dump(read_event_dump(spark, tables_dir), dump.EVENT_DUMP))


def check_audit_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dump.check_dump(dump.decode_dump(read_event_dump(spark, tables_dir), dump.EVENT_DUMP), dump.EVENT_DUMP)


def clone_catalog(
    spark: SparkSession, tables_dir: str, reports: dict | None = None, dump_path: str | None = None
) -> DataFrame:
    """Restore the dumped catalog; rejected lines quarantined, pattern problems reported.

    The dump is the table of lines in ``tables_dir``, or the text files at ``dump_path`` if given.
    """
    lines = dump.read_dump_text(spark, dump_path) if dump_path else read_catalog_dump(spark, tables_dir)
    _, catalog = _restore(lines, dump.CATALOG_DUMP, "api_operations", reports)
    _report(reports, "check_patterns", pattern_problems(catalog))
    return catalog


def clone_catalog_from_dump(
    spark: SparkSession, tables_dir: str, reports: dict | None = None, dump_path: str | None = None
) -> DataFrame:
    return clone_catalog(spark, tables_dir, reports, dump_path)


def check_catalog_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    decoded = dump.decode_dump(read_catalog_dump(spark, tables_dir), dump.CATALOG_DUMP)
    return dump.check_dump(decoded, dump.CATALOG_DUMP)


def check_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems of the patterns of the dumped catalog's accepted rows."""
    decoded = dump.decode_dump(read_catalog_dump(spark, tables_dir), dump.CATALOG_DUMP)
    return pattern_problems(dump.accepted_rows(decoded, dump.CATALOG_DUMP))


def _dump_files(df: DataFrame, columns: Iterable[str], timestamps: Iterable[str]) -> str:
    """Write a table as text dump files; returns their folder."""
    path = new_path(df.sparkSession, "dump")
    dump.write_text(dump.encode_dump(df, list(columns), list(timestamps)), path)
    return path


def _dump_lines(df: DataFrame, columns: Iterable[str], timestamps: Iterable[str], reports: dict | None) -> DataFrame:
    path = _dump_files(df, columns, timestamps)
    _report(reports, "dump_path", path)
    return df.sparkSession.read.text(path).select(F.col("value").alias("line"))


def dump_audit_log(spark: SparkSession, tables_dir: str, reports: dict | None = None) -> DataFrame:
    """The log as COPY text lines, written as plain text files."""
    return _dump_lines(read_events(spark, tables_dir), EVENT_COLUMNS, TIMESTAMP_COLUMNS, reports)


def dump_catalog(spark: SparkSession, tables_dir: str, reports: dict | None = None) -> DataFrame:
    """The catalog as COPY text lines, written as plain text files."""
    return _dump_lines(read_catalog(spark, tables_dir), CATALOG_COLUMNS, (), reports)


def apply_label_mapping(
    spark: SparkSession, tables_dir: str, mapping: DataFrame | None = None, on_existing: str = KEEP
) -> DataFrame:
    """Apply (request_uri, verb, op_id) rows to the log; by default the labels of the dumped copy."""
    events = read_events(spark, tables_dir)
    if mapping is None:
        mapping = export.label_mapping(clone_audit_log(spark, tables_dir))
    return _snapshot(labelling.apply_label_mapping(events, mapping, on_existing), "mapped-log")


def sync_labels_to_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the log's labels on the restored dump copy, as its update script would."""
    source = read_events(spark, tables_dir)
    target = clone_audit_log(spark, tables_dir)
    return _snapshot(labelling.sync_labels(source, target), "synced-copy")


def dump_label_export(spark: SparkSession, tables_dir: str, reports: dict | None = None) -> DataFrame:
    """Restore the dump, label it with the overwrite rule, and build its update script."""
    catalog = read_catalog(spark, tables_dir)
    validate_catalog(catalog)  # before anything is written
    labelled = _label_log(clone_audit_log(spark, tables_dir, reports), catalog, reports)
    return _script_of(labelled, reports)


def dump_label_redump(spark: SparkSession, tables_dir: str, reports: dict | None = None) -> DataFrame:
    """Restore the dump, label it with the overwrite rule, and write it back as dump text."""
    catalog = read_catalog(spark, tables_dir)
    validate_catalog(catalog)  # before anything is written
    labelled = _label_log(clone_audit_log(spark, tables_dir, reports), catalog, reports)
    return _dump_lines(labelled, EVENT_COLUMNS, TIMESTAMP_COLUMNS, reports)


def clone_label_restore(spark: SparkSession, tables_dir: str, reports: dict | None = None) -> DataFrame:
    """Clone the log and its catalog through text dumps, label the clone, and bring its labels back to the log.

    Returns the log with the greatest label that the clone has for each key.
    """
    original, catalog = _inputs(spark, tables_dir)
    log_path = _dump_files(original, EVENT_COLUMNS, TIMESTAMP_COLUMNS)
    catalog_path = _dump_files(catalog, CATALOG_COLUMNS, ())
    restored_catalog = clone_catalog(spark, tables_dir, reports, catalog_path)
    labelled = _label_log(clone_audit_log(spark, tables_dir, reports, log_path), restored_catalog, reports)
    _script_of(labelled, reports)
    return _snapshot(labelling.sync_labels(labelled, original), "relabelled-original")


def _valid_catalog(restored: DataFrame, reports: dict | None) -> DataFrame:
    """The operations whose patterns are valid, written as a table; the others are set aside with the reason."""
    valid = re2_valid("regexp")
    _report(reports, "invalid_patterns", restored.filter(~valid).withColumn("reason", F.lit("invalid pattern")))
    return _snapshot(restored.filter(valid), "new-catalog")


def adopt_new_catalog(spark: SparkSession, tables_dir: str, reports: dict | None = None) -> DataFrame:
    """Restore the dumped catalog, relabel the whole log with it, and count what moves between operations.

    Patterns that aren't valid are set aside.  Each distinct key is matched once per catalog; the log itself is only
    counted by key and rewritten with its new labels.
    """
    events, catalog = _inputs(spark, tables_dir)
    validate_catalog(catalog)  # before anything is written
    new_catalog = _valid_catalog(clone_catalog(spark, tables_dir, reports), reports)
    keys = _snapshot(events.groupBy(*KEY).agg(F.count("*").alias("n_rows")), "keys")
    unlabelled = keys.withColumn("op_id", F.lit(None).cast("string"))
    old, new = (
        _snapshot(labelling.key_winners(unlabelled, c).select(*KEY, "op_id"), "winners") for c in (catalog, new_catalog)
    )
    _report(reports, "relabelled_log", apply_mapping(_reset_labels(events), new, KEY, OVERWRITE, in_pieces=True))
    moved = keys.join(old.withColumnRenamed("op_id", "old_op_id"), KEY, "left").join(
        new.withColumnRenamed("op_id", "new_op_id"), KEY, "left"
    ).filter(~F.col("old_op_id").eqNullSafe(F.col("new_op_id")))
    return moved.groupBy("old_op_id", "new_op_id").agg(F.count("*").alias("n_keys"), F.sum("n_rows").alias("n_rows"))


def clients_of_removed_operations(spark: SparkSession, tables_dir: str, reports: dict | None = None) -> DataFrame:
    """Restore the dumped catalog and list the clients that still call operations it no longer has.

    Only the keys of removed operations are matched against the new catalog.
    """
    events, catalog = _inputs(spark, tables_dir)
    validate_catalog(catalog)  # before anything is written
    new_catalog = _valid_catalog(clone_catalog(spark, tables_dir, reports), reports)
    operations = lambda keys, c: labelling.key_winners(keys.withColumn("op_id", F.lit(None).cast("string")), c).select(*KEY, "op_id")
    removed = catalog.select(F.col("id").alias("op_id")).join(new_catalog.select(F.col("id").alias("op_id")), "op_id", "left_anti")
    old = operations(events.select(*KEY).distinct(), catalog)
    old = _snapshot(old.join(removed, "op_id", "left_semi"), "keys-of-removed-operations")
    new = operations(old.select(*KEY), new_catalog).withColumnRenamed("op_id", "new_op_id")
    return usage.clients_of_operations(events, old.join(new, KEY, "left"))


def maintain_key_labels(
    spark: SparkSession, tables_dir: str, folder: str | None = None, reports: dict | None = None
) -> DataFrame:
    """Build a stored table of each key's operation from the log, add the stream's keys, then adopt the dumped catalog.

    Each step tests only URIs or patterns that are new.  Returns every key with the step (1 or 2) that brought it, and
    its operation before and after the catalog changed.
    """
    events, catalog = _inputs(spark, tables_dir)
    validate_catalog(catalog)  # before anything is written
    table = KeyTable(spark, folder or new_path(spark, "key-labels")).replace_catalog(catalog)
    before = table.change - 1
    table = table.add_events(events).add_events(read_stream_table(spark, tables_dir))
    old = _snapshot(table.operations(), "old-operations")
    table = table.replace_catalog(_valid_catalog(clone_catalog(spark, tables_dir, reports), reports))
    return old.withColumnRenamed("op_id", "old_op_id").join(table.operations().drop("added_in"), KEY).select(
        *KEY, (F.col("added_in") - 1 - before).alias("added_in"), "old_op_id", "op_id"
    )


def label_arrivals_and_export(
    spark: SparkSession, tables_dir: str, paths: streams.StreamPaths | None = None, reports: dict | None = None
) -> DataFrame:
    """Take new arrivals into the log, label what is pending, and write update statements for the keys labelled."""
    catalog = read_catalog(spark, tables_dir)
    stats = validate_catalog(catalog)  # before anything is written
    run = LabelRun(_snapshot(merge_stream_into_log(spark, tables_dir, paths), "merged-log"), catalog, stats)
    winners = run.winners.select(*KEY, "op_id")
    _report(reports, "labelled_log", run.labelled())
    statements = _snapshot(export.render_updates(export.chunk_mapping(winners)), "update-statements")
    _report(reports, "script_path", write_script(statements))
    return statements


# --- databases --------------------------------------------------------------


def clone_from_database(
    spark: SparkSession, url: str, events_table: str = "audit_events", catalog_table: str = "api_operations",
    digits: int = 1, properties: dict | None = None, reports: dict | None = None,
) -> DataFrame:
    """Copy the log (in parallel uuid ranges) and the catalog out of a database into snapshots."""
    events = read_database(
        spark, url, events_table, EVENT_SCHEMA, key="audit_id", bounds=uuid_range_bounds(digits), properties=properties
    ).withColumn("audit_id", F.lower("audit_id"))
    from oplabel.schema import CATALOG_SCHEMA

    catalog = read_database(spark, url, catalog_table, CATALOG_SCHEMA, properties=properties)
    _report(reports, "catalog", catalog)
    return _snapshot(events, "cloned-log")


def label_rows_by_key(events: DataFrame) -> DataFrame:
    """One (request_uri, verb, op_id) row per labelled key, with its greatest label."""
    return events.filter(F.col("op_id").isNotNull()).groupBy(*KEY).agg(F.max("op_id").alias("op_id"))


def write_labels_to_database(
    spark: SparkSession, tables_dir: str, url: str, target: str, staging: str,
    column_types: str | None = None, properties: dict | None = None, reports: dict | None = None,
) -> DataFrame:
    """Store the log's labels by key in ``target``: parallel staging writes, then one UPDATE."""
    rows = label_rows_by_key(read_events(spark, tables_dir))
    n = write_labels_database(rows, url, target, staging, column_types=column_types, properties=properties)
    _report(reports, "target_rows_updated", n)
    return rows


# --- streams ------------------------------------------------------------------


def _stream_paths(spark: SparkSession, name: str) -> streams.StreamPaths:
    base = new_path(spark, name)
    return streams.StreamPaths(checkpoint=f"{base}/checkpoint", sink=f"{base}/sink")


def label_stream(spark: SparkSession, tables_dir: str, paths: streams.StreamPaths | None = None) -> DataFrame:
    return streams.label_stream(
        spark, table_path(tables_dir, "audit_stream"), read_catalog(spark, tables_dir),
        paths or _stream_paths(spark, "label-stream"),
    )


def merge_stream_into_log(spark: SparkSession, tables_dir: str, paths: streams.StreamPaths | None = None) -> DataFrame:
    return streams.merge_stream_into_log(
        spark, table_path(tables_dir, "audit_stream"), read_events(spark, tables_dir),
        paths or _stream_paths(spark, "merge-stream"),
    )


def stream_hits_per_operation(
    spark: SparkSession, tables_dir: str, paths: streams.StreamPaths | None = None
) -> DataFrame:
    return running_counts.stream_hits_per_operation(
        spark, table_path(tables_dir, "audit_stream"), read_catalog(spark, tables_dir),
        paths or _stream_paths(spark, "stream-hits"),
    )


def stream_label_changes(
    spark: SparkSession, tables_dir: str, arrivals: str, paths: streams.StreamPaths | None = None
) -> DataFrame:
    """The rows that later batches relabel, for arrival files in the folder ``arrivals``, one batch each."""
    return streams.stream_label_changes(
        spark, arrivals, read_catalog(spark, tables_dir), paths or _stream_paths(spark, "stream-label-changes")
    )


def assemble_requests(
    spark: SparkSession, tables_dir: str, arrivals: str, paths: streams.StreamPaths | None = None
) -> DataFrame:
    """One record per request, from the stages in the arrival files in the folder ``arrivals``, one batch each."""
    return request_streams.assemble_requests(
        spark, arrivals, read_catalog(spark, tables_dir), paths or _stream_paths(spark, "assemble-requests")
    )


def label_stream_overwrite(spark: SparkSession, tables_dir: str, paths: streams.StreamPaths | None = None) -> DataFrame:
    return streams.label_stream_overwrite(
        spark, table_path(tables_dir, "audit_stream"), read_catalog(spark, tables_dir),
        paths or _stream_paths(spark, "label-stream-overwrite"),
    )
