"""Whole jobs over a small hand-made folder of tables, with results written by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oplabel.plans import jobs
from oplabel.schema import CATALOG_COLUMNS, EVENT_COLUMNS, TIMESTAMP_COLUMNS
from oplabel.sources.dump import encode_dump
from tests.golden import catalog_df, events_df, labels_by_row

POD = "/api/v1/namespaces/a/pods/p"
# Made-up copy of the log: other requests, two of whose keys the log has labels for.
COPY = [
    (101, "ResponseComplete", "update", POD, None), (102, "ResponseComplete", "patch", POD, "mine"),
    (103, "ResponseComplete", "get", "/version", None), (104, "ResponseComplete", "connect", "/nope", "kept"),
]
# Made-up catalog dump: a good line, a pattern that isn't valid, one that reads differently elsewhere, and a short line.
CATALOG_LINES = [
    "readPod\tget\t/p\t^/pods$\t\tv1\tPod\tcore\tsays \\\\o/", "broken\tget\t/p\t(\t\tv1\tPod\tcore\t-",
    "named\tget\t/p\t^/(?P<name>[^/]+)$\t\tv1\tPod\tcore\t-", "short\tget",
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    numbered = lambda lines: spark.createDataFrame(list(enumerate(lines, 1)), "line_no long, line string")
    dumped = [r.line for r in encode_dump(events_df(spark, COPY), EVENT_COLUMNS, TIMESTAMP_COLUMNS).collect()]
    for name, table in {
        "api_operations": catalog_df(spark), "audit_events": events_df(spark),
        "event_dump": numbered(dumped), "operation_dump": numbered(CATALOG_LINES),
    }.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_work_of_matching_is_uris_times_patterns(spark, tables):
    assert [tuple(r) for r in jobs.estimate_match_work(spark, tables).collect()] == [(13.0, 9.0, 117.0)]


def test_dumped_lines_restore_the_tables(spark, tables):
    assert "headMetrics\thead\t/p\t^/metrics$\t\tv1\tPod\tcore\tmade up" in {r.line for r in jobs.dump_catalog(spark, tables).collect()}
    reports: dict = {}
    assert jobs.dump_audit_log(spark, tables, reports).count() == events_df(spark).count()
    restored = jobs.clone_audit_log(spark, tables, dump_path=reports["dump_path"])
    assert sorted(map(str, restored.collect())) == sorted(map(str, events_df(spark).collect()))


def test_catalog_dump_is_checked_before_it_is_loaded(spark, tables):
    assert [tuple(r) for r in jobs.check_catalog_dump(spark, tables).collect()] == [("field_count", None, 1)]
    assert [r.id for r in jobs.clone_catalog_from_dump(spark, tables).orderBy("id").collect()] == ["broken", "named", "readPod"]
    problems = {(r.id, r.problem) for r in jobs.check_patterns(spark, tables).collect()}
    assert ("broken", "invalid") in problems and {i for i, _ in problems} == {"broken", "named"}


def test_labels_reach_the_copy_as_its_update_script_would_set_them(spark, tables):
    assert labels_by_row(jobs.sync_labels_to_copy(spark, tables)) == {
        (101, "ResponseComplete"): "legacyA", (102, "ResponseComplete"): "legacyB",
        (103, "ResponseComplete"): None, (104, "ResponseComplete"): "kept",
    }


def test_the_copy_is_labelled_and_sent_back(spark, tables):
    statements = {r.op_id: r.n_keys for r in jobs.dump_label_export(spark, tables).collect()}
    assert statements == {"replacePod": 1, "mine": 1, "versionA": 1, "kept": 1}
    label = F.split("line", "\t")
    sent = jobs.dump_label_redump(spark, tables).select(F.substring(label[0], -3, 3).alias("n"), label[2].alias("op_id")).collect()
    assert {(r.n, r.op_id) for r in sent} == {("101", "replacePod"), ("102", "mine"), ("103", "versionA"), ("104", "kept")}


@pytest.mark.parametrize("on_existing, changed", [("keep", {14: "kept"}), ("overwrite", {14: "kept", 8: "mine"})])
def test_labels_of_the_copy_come_to_the_log(spark, tables, on_existing, changed):
    found = labels_by_row(jobs.apply_label_mapping(spark, tables, on_existing=on_existing))
    before = labels_by_row(events_df(spark))
    assert {row[0]: label for row, label in found.items() if label != before[row]} == changed
