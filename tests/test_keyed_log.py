"""A log stored by key: the same results as for the plain log, without shuffling its rows."""

from __future__ import annotations

import re
import uuid
from collections import Counter

import pytest

from oplabel.operators import labelling
from oplabel.sources.keyed_log import store_by_key
from oplabel.sources.tables import read_events
from tests.compare import _norm


def _rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def events(spark, small_dir):
    return read_events(spark, small_dir)


@pytest.fixture(scope="module")
def log(spark, events):
    name = f"log_{uuid.uuid4().hex}"
    yield store_by_key(events, name, n_buckets=32)
    for table in (name, f"{name}_frequent"):
        spark.sql(f"drop table {table}")


def shuffled_columns(df) -> list[str]:
    """What each shuffle of the plan moves."""
    plan = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    return re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)


def test_every_row_is_stored_once_and_frequent_keys_apart(events, log):
    assert _rows(log.rows()) == _rows(events)
    frequent = {tuple(r) for r in log.frequent.select("request_uri", "verb").distinct().collect()}
    others = {tuple(r) for r in log.bucketed.select("request_uri", "verb").distinct().collect()}
    assert frequent and not frequent & others


def test_sibling_labels_spread_without_shuffling_log_rows(spark, events, log):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        stored, plain = log.propagate_sibling_labels(), labelling.propagate_sibling_labels(events)
        assert any("audit_id" in columns for columns in shuffled_columns(plain))
        assert not any("audit_id" in columns for columns in shuffled_columns(stored))
        assert _rows(stored) == _rows(plain)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_replayed_labels_are_those_of_the_plain_log(events, log):
    source = events.filter("op_id is not null").sample(0.5, seed=1)
    assert _rows(log.sync_labels(source)) == _rows(labelling.sync_labels(source, events))


def test_a_stored_log_is_never_replaced(events, log):
    with pytest.raises(Exception, match="ALREADY_EXISTS"):
        store_by_key(events, log.name)
