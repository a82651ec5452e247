"""Keyed updates of a log in which one key holds a third of the rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from oplabel.operators import labelling
from oplabel.operators.updates import apply_mapping, frequent_keys, join_in_pieces
from oplabel.plans.jobs import LabelRun
from oplabel.schema import KEY
from tests.golden import catalog_df, events_df, uuid_of
from tests.test_keyed_log import shuffled_columns

N = 30_000


@pytest.fixture
def plain_plans(spark):
    """Joins as written: nothing is broadcast by size and no plan changes while it runs."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.fixture
def hot_log(spark):
    uri = F.when(F.col("id") % 3 == 0, "/hot").otherwise(F.concat(F.lit("/"), F.col("id").cast("string")))
    return spark.range(N).select("id", uri.alias("request_uri"), F.lit("get").alias("verb"), F.lit(None).cast("string").alias("op_id"))


def test_a_frequent_key_adds_no_large_task(spark, plain_plans, hot_log):
    assert [r.pieces for r in frequent_keys(hot_log, KEY).collect()] == [3]  # of eight tasks' shares
    mapping = hot_log.select(*KEY).distinct().withColumn("label", F.concat(F.lit("of "), F.col("request_uri")))
    joined = join_in_pieces(hot_log, mapping, KEY).withColumn("task", F.spark_partition_id())
    rows = joined.select("id", "request_uri", "label", "task").collect()
    assert len({r.id for r in rows}) == len(rows) == N and all(r.label == f"of {r.request_uri}" for r in rows)
    plain = hot_log.join(mapping, KEY, "left").groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert max(Counter(r.task for r in rows).values()) < plain
    assert len({r.task for r in rows if r.request_uri == "/hot"}) > 1


@pytest.mark.parametrize("on_existing", ["keep", "overwrite"])
def test_updates_in_pieces_equal_plain_ones(spark, plain_plans, on_existing):
    # Made-up log: one key with most rows, an unmapped key, a key mapped to NULL.
    rows = [(n, "ResponseComplete", "get", "/hot", "old" if n % 2 else None) for n in range(40)]
    rows += [(50, "Panic", "get", "/none", None), (51, "Panic", "get", "/null", "old"), (52, "Panic", "list", "/hot", None)]
    log = events_df(spark, rows)
    mapping = spark.createDataFrame(
        [("/hot", "get", "a"), ("/hot", "get", "b"), ("/null", "get", None), ("/hot", "list", "c"), ("/other", "get", "d")],
        "request_uri string, verb string, op_id string",
    )
    best = mapping.groupBy(*KEY).agg(F.max("op_id").alias("op_id"))
    plain = apply_mapping(log, best, KEY, on_existing)
    found = labelling.apply_label_mapping(log, mapping, on_existing)
    assert found.columns == log.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, plain.collect()))


def test_an_empty_log_has_no_frequent_keys(spark):
    assert frequent_keys(events_df(spark, []), KEY).collect() == []


def test_updates_do_not_sort_the_log(spark, plain_plans, hot_log):
    updated = labelling.propagate_sibling_labels(hot_log.withColumn("op_id", F.when(F.col("id") < 9, F.lit("a"))))
    joins = updated._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in joins and "SortMergeJoin [request_uri" not in joins
    # Nine rows are labelled, three of them of the frequent key.
    assert updated.filter("op_id = 'a'").count() == N // 3 + 6


def test_labelling_single_requests_shuffles_the_log_once(spark, plain_plans):
    # Made-up log: a sibling label, a pooled winner that also reaches a row without URI, and a request nobody chose.
    log = events_df(spark, [
        (1, "RequestReceived", "get", "/version", None), (1, "ResponseComplete", "get", None, None),
        (2, "RequestReceived", "get", "/known", None), (3, "RequestReceived", "get", "/known", "b"),
        (4, "RequestReceived", "get", "/version", None), (5, "RequestReceived", "get", "/known", "a"),
    ])
    chosen = spark.createDataFrame([(uuid_of(1),), (uuid_of(2),)], "audit_id string")
    labelled = labelling.label_single_request(log, catalog_df(spark), chosen)
    assert sum("user_agent" in columns for columns in shuffled_columns(labelled)) == 1
    assert sorted((r.audit_id, r.stage, r.op_id) for r in labelled.collect()) == [
        (uuid_of(1), "RequestReceived", "versionA"), (uuid_of(1), "ResponseComplete", "versionA"),
        (uuid_of(2), "RequestReceived", "a"), (uuid_of(3), "RequestReceived", "b"),
        (uuid_of(4), "RequestReceived", None), (uuid_of(5), "RequestReceived", "a"),
    ]


def test_a_labelling_run_deals_frequent_keys_over_tasks(spark, plain_plans, hot_log):
    run = LabelRun(hot_log.withColumn("audit_id", F.col("id").cast("string")), catalog_df(spark))
    plan = run.labelled()._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin [request_uri" in plan and "__piece" in plan
    assert run.labelled().count() == N
