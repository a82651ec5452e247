"""Export: the labels of a log as key mappings, numbered chunks and SQL update statements.

A replay of the statements on another copy of the log gives every key its
greatest label (statements run in label order and the last one wins), which is
what ``oplabel.operators.labelling.sync_labels`` computes without a script.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oplabel.functions.sqltext import sql_literal
from oplabel.operators.ranking import global_rank
from oplabel.schema import KEY

CHUNK_SIZE = 1000


def label_mapping(events: DataFrame) -> DataFrame:
    """Distinct (op_id, request_uri, verb) of labelled rows, with their row count."""
    return events.filter(F.col("op_id").isNotNull()).groupBy("op_id", *KEY).agg(F.count(F.lit(1)).alias("n_rows"))


def assigned_operations(events: DataFrame) -> DataFrame:
    """Distinct labels in use, in export order, with their keys and rows."""
    return (
        events.filter(F.col("op_id").isNotNull())
        .groupBy("op_id")
        .agg(F.count_distinct(*KEY).alias("n_keys"), F.count(F.lit(1)).alias("n_rows"))
        .orderBy("op_id")
    )


def chunk_mapping(mapping: DataFrame, size: int = CHUNK_SIZE) -> DataFrame:
    """Number each label's keys by (request_uri, verb) and cut them into chunks of ``size``.

    A label may hold most of the keys, so numbering is a distributed global rank
    within each label, not a per-label window in one task.
    """
    if size < 1:
        raise ValueError("chunk size must be at least 1")
    keys = mapping.select("op_id", *KEY).distinct()
    ranked = global_rank(keys, order_by=KEY, partition_by=["op_id"], rank_col="position")
    return ranked.select(
        "op_id", *KEY, "position", F.floor((F.col("position") - 1) / size).cast("int").alias("chunk")
    )


def render_updates(chunks: DataFrame, table: str = "audit_events") -> DataFrame:
    """One UPDATE statement per (op_id, chunk), keys in position order, values quoted."""
    test = F.concat(
        F.lit("(request_uri = "), sql_literal("request_uri"), F.lit(" and verb = "), sql_literal("verb"), F.lit(")")
    )
    grouped = chunks.groupBy("op_id", "chunk").agg(
        F.sort_array(F.collect_list(F.struct(F.col("position"), test.alias("test")))).alias("tests")
    )
    where = F.array_join(F.transform("tests", lambda t: t["test"]), " or ")
    statement = F.concat(
        F.lit(f"update {table} set op_id = "), sql_literal("op_id"), F.lit(" where ("), where, F.lit(");")
    )
    return grouped.select("op_id", "chunk", F.size("tests").cast("int").alias("n_keys"), statement.alias("statement"))


def update_statements(events: DataFrame, size: int = CHUNK_SIZE, table: str = "audit_events") -> DataFrame:
    """The update script of a labelled log: (op_id, chunk, n_keys, statement)."""
    return render_updates(chunk_mapping(label_mapping(events), size), table)
