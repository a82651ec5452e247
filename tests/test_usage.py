"""Who uses which operation and field, and coverage from daily summaries, against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from oplabel.operators import daily_coverage, labelling, usage
from oplabel.plans import jobs
from oplabel.sources.tables import read_catalog, read_events
from tests.compare import _norm
from tests.golden import events_df, uuid_of


@pytest.mark.parametrize("text, paths", [
    ('{"a": {"b": null}, "c": 1}', ["a", "a.b", "c"]),
    ('[{"a": [[{"x": 1}, {"y": 2}]]}]', ["a", "a.x", "a.y"]),
    ('{"a": {"lost": 1}, "a": {"kept": NaN}}', []),
    ('{"a": {"lost": 1}, "a": {"kept": 1e999}}', ["a", "a.kept"]),
    (r'{"é\"": 0}', ['é"']),
    (r'{"\ud800": 0}', ["?"]),
    ('{"": {"": 0}}', ["", "."]),
    ("{}", []), ("", []), ("7", []), ('{"a": 1', []), ("[" * 200_000, []),
])
def test_every_member_of_a_json_text_has_a_path(text, paths):
    assert [".".join(path) for path in usage.member_paths(text)] == paths


def test_fields_are_counted_once_a_request_and_once_a_test(spark):
    # Made-up requests: (request, stage, label, test, spec).
    rows = [
        (1, "RequestReceived", "create", "t1", '{"a": {"b": 1}}'), (1, "ResponseComplete", "create", "t1", '{"a": 2, "c": 3}'),
        (2, "ResponseComplete", "create", None, '{"a": {"b": 1}}'), (3, "ResponseComplete", "create", "", '{"a": []}'),
        (4, "ResponseComplete", "create", "t1", '{"a": {}}'), (5, "ResponseComplete", None, "t1", '{"a": 1}'),
        (6, "ResponseComplete", "patch", "t2", None), (7, "ResponseComplete", "patch", "t2", "{broken"),
    ]
    log = events_df(spark, [(n, stage, "get", "/x", op) for n, stage, op, _, _ in rows]).drop("test_name", "requestspec")
    extra = spark.createDataFrame([(uuid_of(n), stage, test, spec) for n, stage, _, test, spec in rows],
                                  "audit_id string, stage string, test_name string, requestspec string")
    found = usage.field_coverage(log.join(extra, ["audit_id", "stage"])).collect()
    assert {tuple(map(_norm, r)) for r in found} == {
        ("create", "requestspec", ("a",), 4, 2), ("create", "requestspec", ("a", "b"), 2, 1), ("create", "requestspec", ("c",), 1, 1),
    }


def test_field_coverage_of_a_log_equals_plain_counting(spark, small_dir):
    events, catalog = read_events(spark, small_dir), read_catalog(spark, small_dir)
    requests, tests = defaultdict(set), defaultdict(set)
    for r in labelling.label_events(events, catalog).filter("op_id is not null").collect():
        for source in usage.REQUEST_FIELDS:
            for path in usage.member_paths(r[source]):
                requests[r.op_id, source, tuple(path)].add(r.audit_id)
                tests[r.op_id, source, tuple(path)] |= {r.test_name} - {None}
    expected = {(*field, len(ids), len(tests[field])) for field, ids in requests.items()}
    found = jobs.field_coverage(spark, small_dir).collect()
    assert len(found) == len(expected) > 0 and {tuple(map(_norm, r)) for r in found} == expected


def test_clients_of_removed_operations_equal_plain_counting(spark, small_dir):
    events, catalog, reports = read_events(spark, small_dir), read_catalog(spark, small_dir), {}
    jobs.adopt_new_catalog(spark, small_dir, reports)
    new = {(r.audit_id, r.stage): r.op_id for r in reports["relabelled_log"].collect()}
    dumped = jobs.clone_catalog_from_dump(spark, small_dir)
    kept = {r.id for r in dumped.collect()} - {r.id for r in reports["invalid_patterns"].collect()}
    kept |= {r.id for r in dumped.join(reports["invalid_patterns"], ["id", "regexp"], "left_anti").collect()}
    removed = {r.id for r in catalog.collect()} - kept
    calls = defaultdict(list)
    for r in labelling.relabel_from_scratch(events, catalog).collect():
        if r.op_id in removed:
            calls[r.op_id, r.user_agent].append((r.audit_id, new[r.audit_id, r.stage] is None, _norm(r.request_ts)))
    expected = Counter(
        (*client, len({c[0] for c in rows}), len({c[0] for c in rows if c[1]}), max((c[2] for c in rows if c[2]), default=None))
        for client, rows in calls.items()
    )
    found = jobs.clients_of_removed_operations(spark, small_dir)
    assert Counter(tuple(map(_norm, r)) for r in found.collect()) == expected and expected


def test_coverage_of_many_keys_is_within_five_percent(spark):
    # Every day brings 20,000 keys, half of them new; every fifth key is labelled.
    n = 20_000
    day = F.explode(F.sequence(F.lit(0), F.lit(9)))
    log = spark.range(n).select("id", day.alias("day")).select(
        (F.col("id") + F.col("day") * (n // 2)).cast("string").alias("request_uri"), F.lit("get").alias("verb"),
        F.timestamp_seconds(F.col("day") * 86400 + 86399).alias("request_ts"),
    ).withColumn("op_id", F.when(F.col("request_uri").cast("long") % 5 == 0, "labelled"))
    rows = daily_coverage.coverage_of_last_days(daily_coverage.daily_summaries(log)).collect()
    assert len(rows) == 30
    for r in rows:
        days = min(r.n_days, (r.last_day - min(x.last_day for x in rows)).days + 1)
        keys = n + (days - 1) * n // 2
        assert r.found == pytest.approx(keys / 5, rel=0.05) and r.not_found == pytest.approx(keys * 4 / 5, rel=0.05)
