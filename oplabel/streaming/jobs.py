"""Structured Streaming jobs over newly arriving audit events.

Each job reads the arrived events as a file stream and keeps its progress in a
checkpoint folder, so a stop and restart resumes after the last committed
micro-batch with no row lost or repeated.  Labelling needs a regex join and an
arg-max per key, which are batch operators, so it runs inside ``foreachBatch``
on each micro-batch.  Every micro-batch writes its own output folder, named by
the stream (the id in its checkpoint) and the batch, and a retry finds it there.
That makes the at-least-once ``foreachBatch`` sink idempotent, and a stream with
a new checkpoint appends to a used sink instead of taking its batches for done.

* ``label_stream``          - fill missing labels with the winner of the row's key, append.
* ``merge_stream_into_log`` - insert events whose (audit_id, stage) the log lacks, once.
* ``label_stream_overwrite`` - the overwrite rule on a stream: new pending rows of a key
  relabel the key's earlier rows too.
* ``stream_label_changes`` - the audit trail of that rule: which earlier rows each batch relabels.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oplabel.operators.catalog import CatalogStats
from oplabel.operators.labelling import key_winners
from oplabel.operators.matching import key_candidates, pending_key_set, prepare_catalog
from oplabel.operators.resolve import best_operation_per_key
from oplabel.operators.updates import KEEP, apply_mapping
from oplabel.schema import ARRIVAL_SCHEMA, EVENT_COLUMNS, EVENT_KEY, KEY, STREAM_SCHEMA

STREAM_DIR = "stream_id="
BATCH_DIR = "batch_id="


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its checkpoint and its output folders."""

    checkpoint: str
    sink: str


def join_path(base: str, name: str) -> str:
    return f"{base}{'' if base.endswith('/') else '/'}{name}"


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that a stream is to read before anything was written to it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def stream_source(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file stream reads a folder: a single file becomes its folder plus a file-name filter."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return path, None
    return hpath.getParent().toString(), hpath.getName()


def read_event_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None, schema: T.StructType = STREAM_SCHEMA
) -> DataFrame:
    """The arrived events under ``path`` (a folder, or one file) as a stream with the declared stream schema."""
    folder, name = stream_source(spark, path)
    reader = spark.readStream.schema(schema)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def _batch_complete(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(join_path(path, "_SUCCESS"))
    return bool(marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker))


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a stream keeps in its checkpoint from its first start on.

    Every batch asks for it, so the small file is opened directly, which takes no Spark job.
    """
    jvm = spark.sparkContext._jvm
    metadata = jvm.org.apache.hadoop.fs.Path(join_path(checkpoint, "metadata"))
    opened = metadata.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(metadata)
    try:
        return json.loads(jvm.org.apache.commons.io.IOUtils.toString(opened, "UTF-8"))["id"]
    finally:
        opened.close()


def write_batch(df: DataFrame, sink: str, checkpoint: str, batch_id: int) -> None:
    """Write one micro-batch's output folder; a retry finds it complete and leaves it.

    Outputs depend only on the batch's rows, so a complete folder from an
    earlier attempt is already right.  An incomplete one, left by this job's
    failed attempt, is replaced.
    """
    own = stream_id(df.sparkSession, checkpoint)
    path = join_path(sink, f"{STREAM_DIR}{own}/{BATCH_DIR}{batch_id}")
    if not _batch_complete(df.sparkSession, path):
        df.write.mode("overwrite").parquet(path)


def run_stream(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str = "append") -> None:
    """Hand everything that has arrived to ``handler``, batch by batch, and return."""
    query = (
        stream.writeStream.foreachBatch(handler).outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_sink(spark: SparkSession, sink: str, schema) -> DataFrame:
    """All committed micro-batch outputs of a sink folder, without the folders' ids."""
    try:
        return spark.read.schema(schema).parquet(sink).select(*schema.fieldNames())
    except Exception as err:  # a sink no batch has written to yet
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def label_batch(batch: DataFrame, catalog: DataFrame, stats: CatalogStats, on_existing: str = KEEP) -> DataFrame:
    """One micro-batch labelled by the winners of its own pending keys."""
    winners = key_winners(batch, catalog, stats).select(*KEY, "op_id")
    return apply_mapping(batch, winners, KEY, on_existing)


def label_stream(
    spark: SparkSession,
    source: str,
    catalog: DataFrame,
    paths: StreamPaths,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Label arriving events with the keep rule and append them, one row per arrived row.

    The catalog is checked once before the stream starts.  A row's label
    depends only on its own key and the catalog, so the output does not depend
    on batch boundaries or restarts.  Returns the sink's rows.
    """
    stats = prepare_catalog(catalog)
    columns = STREAM_SCHEMA.fieldNames()

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(label_batch(batch, catalog, stats).select(*columns), paths.sink, paths.checkpoint, batch_id)

    run_stream(read_event_stream(spark, source, files_per_batch), handle, paths.checkpoint)
    return read_sink(spark, paths.sink, STREAM_SCHEMA)


def merge_stream_into_log(
    spark: SparkSession,
    source: str,
    log: DataFrame,
    paths: StreamPaths,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Insert arriving events whose (audit_id, stage) is new; never replace or repeat a row.

    Of several arrived rows of one key the one with the smallest ``seq`` is
    inserted, whichever batch brought it.  A batch reads only its own rows; the
    log's keys are read once, when everything has arrived.
    Returns the merged log: the log's rows plus the inserted ones.
    """
    arrived = F.struct("seq", *EVENT_COLUMNS)

    def first_arrivals(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*EVENT_KEY).agg(F.min_by(arrived, "seq").alias("row")).select("row.*")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(first_arrivals(batch), paths.sink, paths.checkpoint, batch_id)

    run_stream(read_event_stream(spark, source, files_per_batch), handle, paths.checkpoint)
    columns = ["seq", *EVENT_COLUMNS]
    schema = T.StructType([STREAM_SCHEMA[c] for c in columns])
    first = first_arrivals(read_sink(spark, paths.sink, schema)).select(*EVENT_COLUMNS)
    return log.select(*EVENT_COLUMNS).unionByName(first.join(log.select(*EVENT_KEY), EVENT_KEY, "left_anti"))


def label_stream_overwrite(
    spark: SparkSession,
    source: str,
    catalog: DataFrame,
    paths: StreamPaths,
    files_per_batch: int | None = None,
) -> DataFrame:
    """The overwrite rule on a stream: each batch's pending keys relabel every row of those keys so far.

    A micro-batch finds the winners of its pending keys (winners depend on the
    key alone) and appends them to a key-winner table; a key relabelled again
    later gets the same winner, so the table is idempotent.  The labelled
    stream is every arrived row, with its key's winner if the key had a pending
    row in the row's own batch or a later one, else its own label: what the
    main labelling tool leaves when run once after each batch.  Returns that
    view over the sink.
    """
    stats = prepare_catalog(catalog)
    rows_sink = join_path(paths.sink, "rows")
    winners_sink = join_path(paths.sink, "winners")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*STREAM_SCHEMA.fieldNames()), rows_sink, paths.checkpoint, batch_id)
        winners = best_operation_per_key(key_candidates(pending_key_set(batch), catalog, stats))
        write_batch(winners.select(*KEY, "op_id"), winners_sink, paths.checkpoint, batch_id)

    run_stream(read_event_stream(spark, source, files_per_batch), handle, paths.checkpoint)
    own = f"{STREAM_DIR}{stream_id(spark, paths.checkpoint)}"
    rows = spark.read.parquet(join_path(rows_sink, own))
    winners = spark.read.parquet(join_path(winners_sink, own))
    # A row is relabelled if its key had a pending row in its own batch or a later one.
    last = winners.groupBy(*KEY).agg(
        F.max("batch_id").alias("__last_batch"), F.max_by("op_id", "batch_id").alias("__winner")
    )
    joined = rows.join(last, KEY, "left")
    relabel = F.col("__last_batch").isNotNull() & (F.col("batch_id") <= F.col("__last_batch"))
    label = F.when(relabel, F.col("__winner")).otherwise(F.col("op_id"))
    return joined.select(*[label.alias(c) if c == "op_id" else F.col(c) for c in STREAM_SCHEMA.fieldNames()])


CHANGE_SCHEMA = T.StructType([
    T.StructField(name, T.LongType() if name in ("seq", "batch_no", "relabelled_in") else T.StringType())
    for name in ("seq", "batch_no", *EVENT_KEY, *KEY, "relabelled_in", "old_op_id", "new_op_id")
])


def _changes(rows: DataFrame, winners: DataFrame, since: int) -> DataFrame:
    """The ``rows`` that a pending row of a later batch relabels, for batches from ``since`` on.

    A row changes with the first later batch that has a pending row of its key.  It is looked up once per key and batch,
    so a frequent key costs a task as many rows as there are batches.
    """
    touched = rows.join(winners.withColumnRenamed("op_id", "new_op_id"), KEY)
    batches = touched.groupBy(*KEY, "batch_no").agg(F.max(F.col("op_id").isNull()).alias("pending"))
    later = Window.partitionBy(*KEY).orderBy(F.desc("batch_no")).rowsBetween(Window.unboundedPreceding, -1)
    relabelled = batches.withColumn("relabelled_in", F.min(F.when(F.col("pending"), F.col("batch_no"))).over(later))
    relabelled = relabelled.filter(~F.col("pending") & (F.col("relabelled_in") >= since)).drop("pending")
    changed = touched.filter("op_id != new_op_id").withColumnRenamed("op_id", "old_op_id")
    return changed.join(relabelled, [*KEY, "batch_no"]).select(*CHANGE_SCHEMA.fieldNames())


def stream_label_changes(spark: SparkSession, source: str, catalog: DataFrame, paths: StreamPaths) -> DataFrame:
    """Which rows of earlier batches each arriving batch relabels under the overwrite rule.

    Every file in the folder ``source`` is one batch, and they are taken in the order of their times.  One stream
    keeps a few columns of each batch.  A second one takes in all that came since its last run and appends the changes
    to the trail, so patterns are matched and earlier rows are read once a run, not once a batch.
    """
    stats = prepare_catalog(catalog)
    row_schema = T.StructType([ARRIVAL_SCHEMA[c] for c in ("seq", "batch_no", *EVENT_KEY, *KEY, "op_id")])
    rows, winners, changes = (join_path(paths.sink, name) for name in ("rows", "winners", "changes"))
    arriving, tracing = join_path(paths.checkpoint, "arriving"), join_path(paths.checkpoint, "tracing")

    def keep(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, rows, arriving, batch_id)

    def trace(new: DataFrame, batch_id: int) -> None:
        first, last = new.agg(F.min("batch_no"), F.max("batch_no")).first()
        if first is None:
            return
        write_batch(key_winners(new, catalog, stats).select(*KEY, "op_id"), winners, tracing, batch_id)
        stored = spark.read.parquet(join_path(winners, f"{STREAM_DIR}{stream_id(spark, tracing)}/{BATCH_DIR}{batch_id}"))
        known = read_sink(spark, rows, row_schema).filter(F.col("batch_no") <= last)
        write_batch(_changes(known, stored, first), changes, tracing, batch_id)

    make_folder(spark, rows)
    run_stream(read_event_stream(spark, source, 1, row_schema), keep, arriving)
    run_stream(spark.readStream.schema(row_schema).parquet(rows), trace, tracing)
    return read_sink(spark, join_path(changes, f"{STREAM_DIR}{stream_id(spark, tracing)}"), CHANGE_SCHEMA)
