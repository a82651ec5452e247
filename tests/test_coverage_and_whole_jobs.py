"""Coverage reports, whole jobs and the relabelling trail, against plain Python or a replay of their statements."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from oplabel.operators import coverage, labelling
from oplabel.operators.matching import match_uris, pending_rows
from oplabel.plans import jobs
from oplabel.schema import ARRIVAL_SCHEMA
from oplabel.sources.tables import read_catalog, read_events
from oplabel.streaming import jobs as streams
from tests.compare import _norm
from tests.golden import catalog_df, events_df
from tests.test_rounds_and_export import _duck_escape


def _rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def labelled(spark, small_dir):
    events, catalog = read_events(spark, small_dir), read_catalog(spark, small_dir)
    return labelling.label_events(events, catalog).select("test_name", "op_id").checkpoint()


@pytest.mark.parametrize("at_once", [3, 1000])
def test_tests_are_ranked_like_a_plain_greedy_choice(spark, small_dir, labelled, at_once):
    catalog = read_catalog(spark, small_dir)
    ids = {r.id for r in catalog.collect()}
    covers = defaultdict(set)
    for r in labelled.collect():
        if r.test_name is not None and r.op_id in ids:
            covers[r.test_name].add(r.op_id)
    expected, covered = [], set()
    while covers:
        name = min(covers, key=lambda t: (-len(covers[t] - covered), t.encode()))
        new = covers.pop(name) - covered
        if not new:
            break
        covered |= new
        expected.append((len(expected) + 1, name, len(new), len(covered)))
    if at_once == 3:  # many passes: enough to check the first steps
        keep = {name for _, name, _, _ in expected[:12]}
        part = labelled.filter(F.col("test_name").isin(*keep))
        assert [tuple(r) for r in coverage.rank_tests_by_new_coverage(part, catalog, at_once).collect()] == expected[:12]
    else:
        assert [tuple(r) for r in coverage.rank_tests_by_new_coverage(labelled, catalog).collect()] == expected


def test_suggested_patterns_match_every_uri_that_lacks_one(spark, small_dir):
    events, catalog = read_events(spark, small_dir), read_catalog(spark, small_dir)
    suggested = jobs.suggest_patterns(spark, small_dir)
    uris = pending_rows(events).select("request_uri").distinct()
    lacking = uris.join(match_uris(uris, catalog).select("request_uri").distinct(), "request_uri", "left_anti")
    assert sum(r.n_uris for r in suggested.collect()) == lacking.count() > 0
    assert match_uris(lacking, suggested).select("request_uri").distinct().count() == lacking.count()


def test_a_new_catalog_moves_the_rows_whose_labels_differ(spark, small_dir):
    events, catalog = read_events(spark, small_dir), read_catalog(spark, small_dir)
    reports: dict = {}
    got = {(r.old_op_id, r.new_op_id): (r.n_keys, r.n_rows) for r in jobs.adopt_new_catalog(spark, small_dir, reports).collect()}
    row = ["audit_id", "stage", "request_uri", "verb", "op_id"]
    old = {tuple(r)[:4]: r.op_id for r in labelling.relabel_from_scratch(events, catalog).select(*row).collect()}
    new = {tuple(r)[:4]: r.op_id for r in reports["relabelled_log"].select(*row).collect()}
    moved = [(old[k], new[k], k[2:]) for k in old if old[k] != new[k]]
    expected = {pair: (len({k for o, n, k in moved if (o, n) == pair}), c) for pair, c in Counter(m[:2] for m in moved).items()}
    assert got == expected and old.keys() == new.keys()
    assert reports["invalid_patterns"].count() > 0


def test_labels_of_a_clone_come_back_to_the_log(spark, small_dir):
    events, catalog = read_events(spark, small_dir), read_catalog(spark, small_dir)
    expected = labelling.sync_labels(labelling.label_events(events, catalog), events)
    assert _rows(jobs.clone_label_restore(spark, small_dir)) == _rows(expected)


def test_statements_for_arrivals_turn_the_merged_log_into_the_labelled_one(spark, small_dir, tmp_path):
    reports: dict = {}
    statements = jobs.label_arrivals_and_export(spark, small_dir, reports=reports).orderBy("op_id", "chunk").collect()
    merged = str(tmp_path / "merged")
    jobs.merge_stream_into_log(spark, small_dir).select("audit_id", "stage", "request_uri", "verb", "op_id").write.parquet(merged)
    con = duckdb.connect()
    con.execute(f"create table audit_events as select * from read_parquet('{merged}/*.parquet')")
    for s in statements:
        con.execute(_duck_escape(s.statement))
    replayed = Counter(con.execute("select audit_id, stage, op_id from audit_events").fetchall())
    assert replayed == _rows(reports["labelled_log"].select("audit_id", "stage", "op_id"))


def test_trail_lists_each_row_that_a_later_batch_relabels(spark, tmp_path):
    # Made-up arrivals: (seq, batch, uri, label), all with the verb get.
    arrivals = [
        (1, 1, "/version", "old"), (2, 1, "/version", "versionA"), (3, 1, "/metrics", "x"), (8, 1, "/apis/apps/v1", ""),
        (4, 2, "/version", None), (5, 2, "/version", "mine"), (6, 2, "/metrics", None),
        (7, 4, "/version", None), (9, 4, "/apis/apps/v1", None),
    ]
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def arrive(batch: int) -> None:
        rows = [r for r in arrivals if r[1] == batch]
        events = events_df(spark, [(seq, "ResponseComplete", "get", uri, label) for seq, _, uri, label in rows])
        numbered = events.withColumns({"seq": F.substring("audit_id", -12, 12).cast("long"), "batch_no": F.lit(batch).cast("long")})
        numbered.select(*ARRIVAL_SCHEMA.fieldNames()).coalesce(1).write.parquet(str(tmp_path / f"batch-{batch}"))
        part = next((tmp_path / f"batch-{batch}").glob("part-*.parquet"))
        os.link(part, inbox / part.name)
        os.utime(inbox / part.name, (1_700_000_000 + batch, 1_700_000_000 + batch))

    paths = streams.StreamPaths(checkpoint=str(tmp_path / "checkpoint"), sink=str(tmp_path / "sink"))
    arrive(1)
    arrive(2)
    streams.stream_label_changes(spark, str(inbox), catalog_df(spark), paths)
    arrive(4)
    trail = streams.stream_label_changes(spark, str(inbox), catalog_df(spark), paths)
    changes = trail.select("seq", "batch_no", "relabelled_in", "old_op_id", "new_op_id").orderBy("seq").collect()
    assert [tuple(r) for r in changes] == [(1, 1, 2, "old", "versionA"), (8, 1, 4, "", "tieB")]
