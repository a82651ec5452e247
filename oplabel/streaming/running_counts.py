"""Running counts over a labelled stream, kept in Spark's state store.

One stream labels the arriving events and appends them to a sink.  A second stream reads that sink, drops what it has
seen before and counts the rest with built-in stateful operators.  A batch reads only its own rows: what earlier
batches brought lives in the state store, and so do the counts.  Both streams keep a checkpoint, so a restart goes on
after the last finished batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oplabel.operators.matching import prepare_catalog
from oplabel.schema import EVENT_KEY, STREAM_SCHEMA
from oplabel.streaming import jobs as streams

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
#: Keeps state on the executors' disks, with its changes in the checkpoint; the default store holds it all in memory.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
COUNTS = T.StructType().add("op_id", "string").add("n_events", "long").add("n_requests", "long")


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams that start here keep their state in RocksDB, unless the session names a store of its own."""
    chosen = spark.conf.get(STATE_STORE_CONF, None)
    default = "HDFSBackedStateStoreProvider"
    if chosen is None or chosen.endswith(default):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB)
    try:
        yield
    finally:
        if chosen is None:
            spark.conf.unset(STATE_STORE_CONF)
        else:
            spark.conf.set(STATE_STORE_CONF, chosen)


def count_distinct_hits(labelled: DataFrame) -> DataFrame:
    """Distinct events and distinct requests per label, for a stream or a table of (op_id, audit_id, stage) rows.

    Each row stands once for its event and once for its request, whose stage is left out, so one deduplication serves
    both counts.  Repeats can arrive at any time, so the state has no end date.
    """
    kinds = F.explode(F.array(F.lit("event"), F.lit("request")))
    once = (
        labelled.select("op_id", *EVENT_KEY, kinds.alias("kind"))
        .withColumn("stage", F.when(F.col("kind") == "event", F.col("stage")))
        .dropDuplicates(["op_id", "kind", *EVENT_KEY])
    )
    return once.groupBy("op_id").agg(*[F.count_if(F.col("kind") == kind).alias(f"n_{kind}s") for kind in ("event", "request")])


def stream_hits_per_operation(
    spark: SparkSession, source: str, catalog: DataFrame, paths: streams.StreamPaths, files_per_batch: int | None = None
) -> DataFrame:
    """Running (op_id, n_events, n_requests) over the labelled stream, redeliveries counted once.

    Every row is labelled before repeats are dropped, since rows of one event can carry different labels.  A batch
    writes the counts that it changed, and the last ones written of each label hold.
    """
    stats = prepare_catalog(catalog)
    join = streams.join_path
    labelled, counts = join(paths.sink, "labelled"), join(paths.sink, "counts")
    labelling, counting = join(paths.checkpoint, "labelling"), join(paths.checkpoint, "counting")
    event = T.StructType([STREAM_SCHEMA[c] for c in ("op_id", *EVENT_KEY)])

    def label(batch: DataFrame, batch_id: int) -> None:
        streams.write_batch(streams.label_batch(batch, catalog, stats).select(*event.fieldNames()), labelled, labelling, batch_id)

    def keep(changed: DataFrame, batch_id: int) -> None:
        streams.write_batch(changed, counts, counting, batch_id)

    streams.make_folder(spark, labelled)
    streams.run_stream(streams.read_event_stream(spark, source, files_per_batch), label, labelling)
    with state_on_disk(spark):
        arrived = spark.readStream.schema(event).parquet(labelled)
        if files_per_batch:
            arrived = spark.readStream.schema(event).option("maxFilesPerTrigger", files_per_batch).parquet(labelled)
        streams.run_stream(count_distinct_hits(arrived), keep, counting, output_mode="update")
    own = join(counts, f"{streams.STREAM_DIR}{streams.stream_id(spark, counting)}")
    written = streams.read_sink(spark, own, T.StructType([*COUNTS, T.StructField("batch_id", T.LongType())]))
    last = F.max_by(F.struct("n_events", "n_requests"), "batch_id").alias("last")
    return written.groupBy("op_id").agg(last).select("op_id", "last.*")
