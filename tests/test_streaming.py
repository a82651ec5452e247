"""Streams: results independent of batch boundaries, and restarts that resume exactly."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from oplabel.operators import labelling
from oplabel.schema import STREAM_SCHEMA
from oplabel.sources.tables import read_catalog, read_events, read_stream_table
from oplabel.streaming import jobs as streams
from oplabel.streaming import running_counts
from tests.compare import _norm


def _rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def _split_stream(spark, small_dir, folder, parts=3):
    """Write the stream table as ``parts`` files by seq range, as arriving files would be."""
    stream = read_stream_table(spark, small_dir)
    bounds = stream.approxQuantile("seq", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    paths = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond &= F.col("seq") > edges[i]
        if edges[i + 1] is not None:
            cond &= F.col("seq") <= edges[i + 1]
        path = os.path.join(folder, f"part-{i}")
        stream.filter(cond).coalesce(1).write.parquet(path)
        paths.append(path)
    return stream, paths


def _arrive(paths, inbox, upto):
    os.makedirs(inbox, exist_ok=True)
    for i, path in enumerate(paths[:upto]):
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                target = os.path.join(inbox, f"{i}-{name}")
                if not os.path.exists(target):
                    os.link(os.path.join(path, name), target)


def test_label_stream_equals_batch_keep_labelling_across_restarts(spark, small_dir, tmp_path):
    catalog = read_catalog(spark, small_dir)
    stream, paths = _split_stream(spark, small_dir, str(tmp_path / "parts"))
    inbox = str(tmp_path / "inbox")
    sink = streams.StreamPaths(checkpoint=str(tmp_path / "ck"), sink=str(tmp_path / "sink"))
    _arrive(paths, inbox, 1)
    streams.label_stream(spark, inbox, catalog, sink, files_per_batch=1)
    _arrive(paths, inbox, 3)
    out = streams.label_stream(spark, inbox, catalog, sink, files_per_batch=1)
    expected = labelling.label_events(stream, catalog, on_existing="keep")
    assert out.count() == stream.count()
    assert _rows(out.select(*STREAM_SCHEMA.fieldNames())) == _rows(expected.select(*STREAM_SCHEMA.fieldNames()))


def test_merge_stream_never_repeats_a_key(spark, small_dir, tmp_path):
    stream, paths = _split_stream(spark, small_dir, str(tmp_path / "parts"))
    inbox = str(tmp_path / "inbox")
    log = read_events(spark, small_dir)
    sink = streams.StreamPaths(checkpoint=str(tmp_path / "ck"), sink=str(tmp_path / "sink"))
    _arrive(paths, inbox, 2)
    streams.merge_stream_into_log(spark, inbox, log, sink, files_per_batch=1)
    _arrive(paths, inbox, 3)
    merged = streams.merge_stream_into_log(spark, inbox, log, sink, files_per_batch=1)
    keys = merged.groupBy("audit_id", "stage").count()
    assert keys.filter("count > 1").count() == 0
    new_keys = stream.select("audit_id", "stage").distinct().join(log.select("audit_id", "stage"), ["audit_id", "stage"], "left_anti")
    assert merged.count() == log.count() + new_keys.count()


def test_stream_hits_count_redeliveries_once_across_restarts(spark, small_dir, tmp_path):
    catalog = read_catalog(spark, small_dir)
    stream, paths = _split_stream(spark, small_dir, str(tmp_path / "parts"))
    inbox = str(tmp_path / "inbox")
    sink = streams.StreamPaths(checkpoint=str(tmp_path / "ck"), sink=str(tmp_path / "sink"))
    for arrived in (2, 3, 3):
        _arrive(paths, inbox, arrived)
        got = _rows(running_counts.stream_hits_per_operation(spark, inbox, catalog, sink, files_per_batch=1))
    labelled = labelling.label_events(stream, catalog, on_existing="keep").dropDuplicates(["op_id", "audit_id", "stage"])
    expected = labelled.groupBy("op_id").agg(
        F.count(F.lit(1)).alias("n_events"), F.count_distinct("audit_id").alias("n_requests")
    )
    assert got == _rows(expected)


def test_finding_the_id_of_a_stream_takes_no_job(spark, small_dir, tmp_path):
    """Every batch asks for the id, so a job for it would cost as much as storing a small batch."""
    source = str(tmp_path / "source")
    read_stream_table(spark, small_dir).limit(5).write.parquet(source)
    checkpoint = str(tmp_path / "checkpoint")
    streams.run_stream(streams.read_event_stream(spark, source), lambda batch, batch_id: None, checkpoint)
    context = spark.sparkContext
    context.setJobGroup("stream-id", "look up the id of a stream")
    try:
        found = streams.stream_id(spark, checkpoint)
        jobs_of_all = context.statusTracker().getJobIdsForGroup("stream-id")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert found in (tmp_path / "checkpoint" / "metadata").read_text() and not list(jobs_of_all)
