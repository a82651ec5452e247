"""One record per request, assembled from stages that arrive in different batches, late or more than once.

Three streams follow each other.  The first one stores a few columns of each arriving batch and keeps no state, so many
small batches cost little.  The other two take in all that came since their last run at once, and keep what they know in
Spark's state store, so a run reads only its own rows.  One finds the first row of each (request, stage); the other
collects the stages of each request and writes the records that changed.  The result doesn't depend on how the stages
are cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oplabel.operators.catalog import CatalogStats
from oplabel.operators.matching import key_candidates, prepare_catalog
from oplabel.operators.resolve import best_operation_per_key, best_per_group
from oplabel.schema import ARRIVAL_SCHEMA, EVENT_KEY, KEY
from oplabel.streaming import jobs as streams
from oplabel.streaming.running_counts import state_on_disk

ARRIVED = ["batch_no", *KEY, "request_ts", "stage_ts"]
REQUESTS = "audit_id string, op_id string, stages array<string>, outcome string, ended_in long, duration_us long"


def first_arrivals(arrivals: DataFrame) -> DataFrame:
    """The first row of each (audit_id, stage).

    One that arrives again in a later run is passed on again as it was, which changes nothing in ``collect_stages``.
    """
    first = F.min_by(F.struct(*ARRIVED), F.struct("batch_no", "seq")).alias("first")
    return arrivals.groupBy(*EVENT_KEY).agg(first).select(*EVENT_KEY, "first.*")


def collect_stages(firsts: DataFrame) -> DataFrame:
    """What is known of each request: its stages, the keys they were logged under, when it ended and its times."""
    return firsts.groupBy("audit_id").agg(
        F.collect_set("stage").alias("stages"), F.collect_set(F.struct(*KEY)).alias("keys"),
        F.min(F.when(F.col("stage").isin("Panic", "ResponseComplete"), F.col("batch_no"))).alias("ended_in"),
        F.min("request_ts").alias("request_ts"), F.max("stage_ts").alias("stage_ts"),
    )


def finish_records(requests: DataFrame, catalog: DataFrame, stats: CatalogStats) -> DataFrame:
    """Give each request its outcome, its duration and the best operation of all its keys; each URI is matched once."""
    keys = requests.select("audit_id", F.inline("keys"))
    winners = best_operation_per_key(key_candidates(keys.select(*KEY).distinct(), catalog, stats)).select(*KEY, "op_id", "regexp")
    best = best_per_group(keys.join(winners, KEY), ["audit_id"], op_id="op_id").select("audit_id", "op_id")
    has = lambda stage: F.array_contains("stages", stage)
    outcome = F.when(has("Panic"), "panicked").when(has("ResponseComplete"), "completed").otherwise("open")
    return requests.join(best, "audit_id", "left").select(
        "audit_id", "op_id", F.sort_array("stages").alias("stages"), outcome.alias("outcome"), "ended_in",
        (F.unix_micros("stage_ts") - F.unix_micros("request_ts")).alias("duration_us"),
    )


def assemble_requests(spark: SparkSession, source: str, catalog: DataFrame, paths: streams.StreamPaths) -> DataFrame:
    """The record of every request that has arrived so far.

    Every file in the folder ``source`` is one batch, and they are taken in the order of their times.  A record is
    written again when another stage of its request arrives, and the last one written holds.
    """
    stats = prepare_catalog(catalog)
    join = streams.join_path
    arrived, firsts, collected, records = (join(paths.sink, name) for name in ("arrived", "first-rows", "collected", "records"))
    storing, sifting, assembling = (join(paths.checkpoint, name) for name in ("storing", "sifting", "collecting"))
    row = T.StructType([ARRIVAL_SCHEMA[c] for c in (*EVENT_KEY, *ARRIVED)])
    stored_row = T.StructType([ARRIVAL_SCHEMA["seq"], *row])

    def store(batch: DataFrame, batch_id: int) -> None:
        streams.write_batch(batch.select(*stored_row.fieldNames()), arrived, storing, batch_id)

    def sift(first: DataFrame, batch_id: int) -> None:
        streams.write_batch(first, firsts, sifting, batch_id)

    def assemble(changed: DataFrame, batch_id: int) -> None:
        # Written first, so that the state is read and updated once.
        streams.write_batch(changed, collected, assembling, batch_id)
        batch = f"{streams.STREAM_DIR}{streams.stream_id(spark, assembling)}/{streams.BATCH_DIR}{batch_id}"
        requests = spark.read.schema(changed.schema).parquet(join(collected, batch))
        streams.write_batch(finish_records(requests, catalog, stats), records, assembling, batch_id)

    for folder in (arrived, firsts):
        streams.make_folder(spark, folder)
    streams.run_stream(streams.read_event_stream(spark, source, 1, ARRIVAL_SCHEMA), store, storing)
    with state_on_disk(spark):
        streams.run_stream(first_arrivals(spark.readStream.schema(stored_row).parquet(arrived)), sift, sifting, "update")
        streams.run_stream(collect_stages(spark.readStream.schema(row).parquet(firsts)), assemble, assembling, "update")
    own = join(records, f"{streams.STREAM_DIR}{streams.stream_id(spark, assembling)}")
    schema = T.StructType.fromDDL(REQUESTS)
    written = streams.read_sink(spark, own, T.StructType([*schema, T.StructField("batch_id", T.LongType())]))
    last = F.max_by(F.struct(*schema.fieldNames()[1:]), "batch_id").alias("last")
    return written.groupBy("audit_id").agg(last).select("audit_id", "last.*")
