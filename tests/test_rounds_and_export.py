"""Bounded rounds against an explicit loop, and the exported script replayed in DuckDB."""

from __future__ import annotations

import os

import duckdb
from pyspark.sql import functions as F

from oplabel.operators import export, labelling, reports, rounds
from oplabel.schema import KEY
from oplabel.sources.tables import read_catalog, read_events
from tests.compare import _norm


def _labels(df) -> dict:
    return {(r.audit_id, r.stage): r.op_id for r in df.select("audit_id", "stage", "op_id").collect()}


def _coverage(df) -> tuple[int, int]:
    row = reports.label_coverage(df).first()
    return row.found, row.not_found


def test_key_rounds_equal_explicit_loop(spark, small_dir):
    events, catalog = read_events(spark, small_dir), read_catalog(spark, small_dir)
    n = 120
    result = rounds.label_rounds_until_done(events, catalog, n)
    progress = [tuple(r) for r in result.progress.orderBy("round_no").collect()]

    current = spark.createDataFrame(events.collect(), events.schema)
    expected = []
    taken = 0
    eligible = labelling.key_winners(events, catalog).select(*KEY, "op_id").orderBy(*KEY).collect()
    while True:
        batch = eligible[taken:taken + n]
        if not batch:
            break
        winners = spark.createDataFrame(batch, "request_uri string, verb string, op_id string")
        before = _labels(current)
        current = spark.createDataFrame(
            labelling.apply_mapping(current, winners, KEY, "keep").collect(), events.schema
        )
        after = _labels(current)
        changed = sum(1 for k in after if after[k] != before[k])
        if not changed:
            break
        found, not_found = _coverage(current)
        expected.append((len(expected) + 1, len(batch), changed, found, not_found))
        taken += n
    assert progress == expected
    assert _labels(result.log) == _labels(current)
    assert _labels(result.log) == _labels(labelling.label_events(events, catalog, on_existing="keep"))


def test_request_rounds_end_at_unbounded_request_labelling(spark, small_dir):
    events, catalog = read_events(spark, small_dir), read_catalog(spark, small_dir)
    result = rounds.label_request_rounds_until_done(events, catalog, 100)
    progress = result.progress.orderBy("round_no").collect()
    final = labelling.label_by_request(events, catalog)
    before, after = _labels(events), _labels(final)
    assert _labels(result.log) == after
    assert sum(r.rows_labelled for r in progress) == sum(
        1 for k, v in before.items() if v is None and after[k] is not None
    )
    assert (progress[-1].found, progress[-1].not_found) == _coverage(final)
    n_requests = labelling.request_winners(events, catalog).count()
    assert sum(r.requests_labelled for r in progress) == n_requests
    assert all(r.requests_labelled <= 100 for r in progress)


def test_chunks_of_exactly_the_chunk_size(spark):
    # Made-up keys: 1001 keys under one label, 1000 under another.
    rows = [("opA", f"/k/{i:05d}", "get") for i in range(1001)] + [("opB", f"/k/{i:05d}", "get") for i in range(1000)]
    mapping = spark.createDataFrame(rows, "op_id string, request_uri string, verb string")
    chunks = export.chunk_mapping(mapping, 1000)
    counts = {(r.op_id, r.chunk): r.n for r in chunks.groupBy("op_id", "chunk").agg(F.count("*").alias("n")).collect()}
    assert counts == {("opA", 0): 1000, ("opA", 1): 1, ("opB", 0): 1000}
    positions = [r.position for r in chunks.filter("op_id = 'opA'").orderBy("request_uri").collect()]
    assert positions == list(range(1, 1002))


def test_script_replayed_in_duckdb_equals_sync(spark, small_dir, odd_dir, tmp_path):
    for folder in (small_dir, odd_dir):
        source = read_events(spark, folder)
        target = labelling.reset_labels(source)
        statements = export.update_statements(source).orderBy("op_id", "chunk").collect()
        con = duckdb.connect()
        con.execute("set timezone = 'UTC'")
        con.execute(f"create table audit_events as select * from read_parquet('{os.path.join(folder, 'audit_events.parquet')}')")
        con.execute("update audit_events set op_id = null")
        for s in statements:
            con.execute(_duck_escape(s.statement))
        replayed = {(a, st): op for a, st, op in con.execute("select audit_id, stage, op_id from audit_events").fetchall()}
        synced = _labels(labelling.sync_labels(source, target))
        assert replayed == synced


def _duck_escape(statement: str) -> str:
    """DuckDB has no E'' strings; turn each into a plain literal with its escapes undone."""
    out, i, n = [], 0, len(statement)
    while i < n:
        escaped = statement.startswith("E'", i) and (i == 0 or statement[i - 1] in " (=")
        if escaped or statement[i] == "'":
            j = i + (2 if escaped else 1)
            buf = []
            while True:
                if statement[j] == "'" and statement[j + 1:j + 2] == "'":
                    buf.append("''")
                    j += 2
                elif statement[j] == "'":
                    break
                elif escaped and statement[j] == "\\":
                    buf.append({"n": "\n", "r": "\r", "\\": "\\"}[statement[j + 1]])
                    j += 2
                else:
                    buf.append(statement[j])
                    j += 1
            out.append("'" + "".join(buf) + "'")
            i = j + 1
        else:
            out.append(statement[i])
            i += 1
    return "".join(out)


def test_statement_quoting(spark):
    # Made-up label and key with a quote, a backslash and a line break.
    mapping = spark.createDataFrame([("o'p", "/a'b\\c\nd", "get")], "op_id string, request_uri string, verb string")
    stmt = export.render_updates(export.chunk_mapping(mapping)).first().statement
    assert stmt == (
        "update audit_events set op_id = 'o''p' where ((request_uri = E'/a''b\\\\c\\nd' and verb = 'get'));"
    )
    assert _norm(1) == 1
