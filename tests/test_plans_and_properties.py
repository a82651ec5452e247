"""Plan shape and algebraic properties of labelling."""

from __future__ import annotations

import pytest

from oplabel.operators import labelling, matching
from oplabel.operators.catalog import InvalidCatalogError, validate_catalog
from oplabel.sources.tables import read_catalog, read_events


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _labels(df) -> dict:
    return {(r.audit_id, r.stage): r.op_id for r in df.select("audit_id", "stage", "op_id").collect()}


def test_labelling_plan_broadcasts_catalog_prunes_columns_and_has_no_python(spark, small_dir):
    events, catalog = read_events(spark, small_dir), read_catalog(spark, small_dir)
    out = labelling.label_events(events, catalog)
    out.collect()
    plan = _plan(out)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEvalPython" not in plan
    uris = matching.pending_uris(events)
    formatted = spark._jvm.PythonSQLUtils.explainString(uris._jdf.queryExecution(), "formatted")
    assert "PushedFilters: [IsNull(op_id)" in formatted
    assert "ReadSchema: struct<op_id:string,request_uri:string>" in formatted


def test_label_events_is_idempotent_and_keep_never_changes_a_label(spark, small_dir):
    events, catalog = read_events(spark, small_dir), read_catalog(spark, small_dir)
    once = spark.createDataFrame(labelling.label_events(events, catalog).collect(), events.schema)
    twice = labelling.label_events(once, catalog)
    assert _labels(once) == _labels(twice)
    before = _labels(events)
    kept = _labels(labelling.label_events(events, catalog, on_existing="keep"))
    assert all(kept[k] == v for k, v in before.items() if v is not None)
    assert len(kept) == len(before) == events.count()


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    events, catalog = read_events(spark, small_dir), read_catalog(spark, small_dir)
    a = _labels(labelling.label_events(events, catalog))
    b = _labels(labelling.label_events(events.repartition(7, "audit_id"), catalog))
    assert a == b


def test_invalid_pattern_fails_before_labelling(spark, small_dir):
    events = read_events(spark, small_dir)
    # A made-up catalog row whose pattern does not compile.
    bad = spark.createDataFrame(
        [("brokenOp", "get", "/x", "^/broken/(unclosed$", "", "v1", "K", "c", "d")], read_catalog(spark, small_dir).schema
    )
    with pytest.raises(InvalidCatalogError):
        labelling.label_events(events, read_catalog(spark, small_dir).unionByName(bad))
    assert validate_catalog(read_catalog(spark, small_dir)).n_patterns > 0
