"""A log stored by key, so that updates by key don't shuffle it.

Labelling, sibling labels and replays all join the log with something by (request_uri, verb).  Stored in buckets of that
key, its rows already lie where such joins need them, run after run.  A frequent key would make its bucket too large,
so the rows of frequent keys are stored apart, spread evenly.  They are few keys, and what an update says of
them is broadcast.

Both tables are entered in the session's catalog.  With a shared metastore other sessions can open them by name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oplabel.operators.resolve import replay_labels, sibling_labels
from oplabel.operators.updates import KEEP, OVERWRITE, apply_mapping, frequent_keys
from oplabel.schema import KEY
from oplabel.sources.storage import new_path


@dataclass(frozen=True)
class KeyedLog:
    """The tables ``name``, in buckets of the key, and ``name``_frequent.  No key has rows in both."""

    spark: SparkSession
    name: str

    @property
    def bucketed(self) -> DataFrame:
        return self.spark.table(self.name)

    @property
    def frequent(self) -> DataFrame:
        return self.spark.table(f"{self.name}_frequent")

    def rows(self) -> DataFrame:
        return self.bucketed.unionByName(self.frequent)

    def apply(self, mapping: DataFrame, on_existing: str = KEEP) -> DataFrame:
        """The log with the labels of ``mapping``, which has a row per key at most; only ``mapping`` is shuffled."""
        of_frequent = mapping.join(F.broadcast(self.frequent.select(*KEY).distinct()), KEY, "left_semi")
        return apply_mapping(self.bucketed, mapping, KEY, on_existing).unionByName(
            apply_mapping(self.frequent, F.broadcast(of_frequent), KEY, on_existing)
        )

    def propagate_sibling_labels(self) -> DataFrame:
        """The log with missing labels filled from other rows of the same key."""
        fill = lambda part, labels: apply_mapping(part, labels.select(*KEY, "op_id"), KEY, KEEP)
        return fill(self.bucketed, sibling_labels(self.bucketed)).unionByName(
            fill(self.frequent, F.broadcast(sibling_labels(self.frequent)))
        )

    def sync_labels(self, source: DataFrame) -> DataFrame:
        """The log with the label that a replay of ``source``'s export leaves each key."""
        return self.apply(replay_labels(source), OVERWRITE)


def store_by_key(events: DataFrame, name: str, n_buckets: int | None = None) -> KeyedLog:
    """Store ``events`` as the new tables ``name`` and ``name``_frequent; it fails if one exists.

    A bucket is read by one task, so choose ``n_buckets`` for buckets of some hundred megabytes.  The default is the
    number of shuffle partitions.
    """
    spark = events.sparkSession
    n_buckets = n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    frequent = F.broadcast(frequent_keys(events, KEY, n_buckets).select("key_hash"))
    hashed = events.withColumn("key_hash", F.xxhash64(*KEY))
    part = lambda how: hashed.join(frequent, "key_hash", how).select(*events.columns)
    by_key = part("left_anti").repartition(n_buckets, *KEY).write.bucketBy(n_buckets, *KEY).sortBy(*KEY)
    for table, writer in ((name, by_key), (f"{name}_frequent", part("left_semi").write)):
        writer.option("path", new_path(spark, "keyed-log")).format("parquet").saveAsTable(table)
    return KeyedLog(spark, name)
