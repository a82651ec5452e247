"""Running a Python function over whole texts, in small Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from oplabel.sources.storage import write_snapshot
from oplabel.sources.tables import table_path

ROWS_AT_ONCE = 256
#: Keys that a join may broadcast, and the rows that a key must have to be among them.
MOST_BROADCAST = 50_000
LEAST_FREQUENT = 500
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The ``documents`` table, or the named columns of it."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return docs.select(*columns) if columns else docs


def text_or_empty(docs: DataFrame, column: str = "text") -> Column:
    return F.coalesce(docs[column].cast("string"), F.lit(""))


def map_texts(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    function: Callable[[str], Sequence],
    fields: Iterable[T.StructField],
) -> DataFrame:
    """One row per input row: its id, then what ``function`` returns for its whole text (null: empty)."""
    source = docs.select(docs[id_column], text_or_empty(docs, text_column).alias("_text"))
    schema = T.StructType([T.StructField(id_column, docs.schema[id_column].dataType), *fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                results = [function(text.as_py()) for text in part.column(1)]
                columns = [pa.array(values, field.type) for values, field in zip(zip(*results), list(arrow)[1:])]
                yield pa.RecordBatch.from_arrays([part.column(0).cast(arrow[0].type), *columns], schema=arrow)

    return source.mapInArrow(run, schema)


def keep_rows(docs: DataFrame, judge: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The whole rows of ``docs`` that ``judge`` keeps.

    ``judge`` gets the rows and the name of a column that tells them apart; it returns that column and ``kept``.  So
    every row has a verdict of its own, whether its id is null, repeated or unique.  Rows are known by their place in
    the files of a table; what doesn't come from a table row by row is written as one first.
    """
    try:
        docs.select(docs.metadataColumn("_metadata"))
    except AnalysisException:
        docs = write_snapshot(docs, name="rows")
    place = "row_place"
    while place in map(str.lower, docs.columns):
        place += "_"
    file = docs.metadataColumn("_metadata")
    rows = docs.withColumn(place, F.concat_ws(":", F.xxhash64(file["file_path"]).cast("string"), file["row_index"].cast("string")))
    dropped = write_snapshot(judge(rows, place).filter("not kept").select(place), name="dropped")
    return rows.join(dropped, place, "left_anti").select(*docs.columns)


def by_id(docs: DataFrame, place: str, id_column: str = "doc_id") -> Column:
    """A key that is unique for every row and sorts by id, null last."""
    return F.struct(docs[id_column].isNull().alias("no_id"), docs[id_column].alias("id"), docs[place].alias("place"))


def join_counted(rows: DataFrame, table: DataFrame, on: list[str], n: str) -> DataFrame:
    """Inner join with a table that has one row per key and in ``n`` how many of ``rows`` hold it.

    Keys that hold more than a ``MOST_BROADCAST``-th of the rows are broadcast, which are at most that many.  The others
    are shuffled, so no task gets all rows of a frequent key.
    """
    total = table.agg(F.sum(n)).first()[0] or 0
    often = F.col(n) > max(LEAST_FREQUENT, total // MOST_BROADCAST)
    frequent = F.broadcast(table.filter(often))
    others = rows.join(F.broadcast(table.filter(often).select(*on)), on, "left_anti").join(table.filter(~often), on)
    return rows.join(frequent, on).unionByName(others)
