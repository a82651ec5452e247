"""Reading the catalog, the log, the stream and the dumps from a folder of Parquet tables.

Every reader projects the declared columns in declared order and casts them to
the declared types, so later operators can rely on names and types.  Column
pruning and filters of later steps still reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oplabel.schema import CATALOG_SCHEMA, EVENT_SCHEMA, STREAM_SCHEMA

CATALOG_TABLE = "api_operations"
EVENTS_TABLE = "audit_events"
STREAM_TABLE = "audit_stream"
EVENT_DUMP_TABLE = "event_dump"
CATALOG_DUMP_TABLE = "operation_dump"

DUMP_SCHEMA = T.StructType([T.StructField("line_no", T.LongType(), True), T.StructField("line", T.StringType(), True)])


def table_path(tables_dir: str, name: str) -> str:
    sep = "" if tables_dir.endswith("/") else "/"
    return f"{tables_dir}{sep}{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The declared columns of ``schema``, in its order and with its types."""
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType) -> DataFrame:
    return conform(spark.read.parquet(table_path(tables_dir, name)), schema)


def read_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CATALOG_TABLE, CATALOG_SCHEMA)


def read_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, EVENTS_TABLE, EVENT_SCHEMA)


def read_stream_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The arrived events as a batch table (the streaming jobs read the same files as a stream)."""
    return read_table(spark, tables_dir, STREAM_TABLE, STREAM_SCHEMA)


def read_event_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, EVENT_DUMP_TABLE, DUMP_SCHEMA)


def read_catalog_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CATALOG_DUMP_TABLE, DUMP_SCHEMA)


def spread(df: DataFrame) -> DataFrame:
    """``df`` over at least as many tasks as the cluster has cores, for CPU-heavy row-wise work.

    Large inputs already arrive in many file splits and pass unchanged, as dealing them would shuffle whole rows; only
    an input with fewer splits than cores (a few small files) is dealt round-robin.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(max(cores, int(spark.conf.get("spark.sql.shuffle.partitions"))))
