"""From raw documents to packed training sequences.

Poor texts go first, then exact copies, then near copies.  What is left is sampled to a balanced mixture and packed.
Every stage reads what the one before it wrote, so a failed run can go on from its last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oplabel.llm.exact_dedup import drop_copies
from oplabel.llm.jaccard_join import drop_similar
from oplabel.llm.packing import Capacity, pack
from oplabel.llm.quality_model import drop_poor
from oplabel.llm.source_mix import sample_mix
from oplabel.llm.texts import read_documents
from oplabel.sources.storage import write_snapshot
from oplabel.sources.tables import table_path

#: A training sequence holds at most 16 documents, and attends to at most three quarters of what one full piece would.
SEQUENCE = Capacity(tokens=2048, documents=16, attention=2048**2 * 3 // 4)


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the rows that a classifier trained on the ``labels`` table finds poor; each row is judged by its text."""
    return drop_poor(docs, spark.read.parquet(table_path(tables_dir, "labels")))


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of equal texts, the one with the smallest id; null ids come last."""
    return drop_copies(docs)


def keep_one_of_similar_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of linked near copies.  Empty texts are linked with nothing and stay."""
    return drop_similar(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sample rows so that sources, languages and forms of text get evened-out shares.  Null is a value of its own."""
    return sample_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack every row's tokens into training sequences."""
    return pack(docs, capacity=SEQUENCE)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", keep_one_of_equal_texts),
    ("n-gram Jaccard join", keep_one_of_similar_texts),
    ("mixing sources to target weights", balance_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the packed pieces with their token ids."""
    docs = read_documents(spark, tables_dir)
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = write_snapshot(stage(spark, docs, tables_dir), name=f"stage-{number}")
    return docs
