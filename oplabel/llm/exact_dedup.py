"""Exact deduplication by naming blocks of text with integers.

Each text is cut into blocks of a fixed size.  The distinct blocks are sorted and numbered, so equal blocks share
one integer.  Adjacent pairs of integers are then numbered the same way, again and again, until one integer stands
for the whole text.  Two texts have the same number of blocks and the same integer only if they are identical.

Blocks travel once, to be sorted.  Back at their documents they are recognised by a 128-bit key; the keys are
checked to be free of collisions over all distinct blocks, and others are drawn if they aren't.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oplabel.llm.texts import WHITE_SPACE, by_id, join_counted, keep_rows, read_documents, text_or_empty
from oplabel.sources.storage import write_snapshot

BLOCK_CHARS = 8192
KEY = ["k1", "k2"]


def _normalised(docs: DataFrame, text_column: str) -> Column:
    return F.regexp_replace(text_or_empty(docs, text_column), WHITE_SPACE, " ")


def _blocks(text: Column, block_chars: int) -> Column:
    """The text in blocks; an empty text is one empty block."""
    return F.when(text == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    )


def _key(block: Column, draw: int) -> list[Column]:
    return [F.xxhash64(F.lit(2 * draw + i), block).alias(name) for i, name in enumerate(KEY)]


def _numbered(distinct: DataFrame, order: list[str], keep: list[str]) -> DataFrame:
    """Distinct rows with an integer each: sorted within partitions, numbered upwards."""
    numbered = distinct.sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id())
    return write_snapshot(numbered.select(*keep, "name"), name="names")


def _named_blocks(docs: DataFrame, id_column: str, text_column: str, block_chars: int) -> tuple[DataFrame, DataFrame]:
    """A row per document with the keys of its blocks, and the integer of each key."""
    texts = docs.select(docs[id_column].alias("id"), _normalised(docs, text_column).alias("text"))
    draw = 0
    while True:
        blocks = texts.select(F.explode(_blocks(F.col("text"), block_chars)).alias("block"))
        distinct = blocks.select(*_key(F.col("block"), draw), "block").distinct()
        names = _numbered(distinct, [*KEY, "block"], KEY)
        if names.groupBy(*KEY).count().filter("count > 1").isEmpty():
            break
        draw += 1
    rows = texts.select(
        F.monotonically_increasing_id().alias("row"), "id", F.sha2("text", 256).alias("text_sha256"),
        F.transform(_blocks(F.col("text"), block_chars), lambda b: F.struct(*_key(b, draw))).alias("keys"),
    )
    return write_snapshot(rows, name="block-keys"), names


def identities(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Each row's ``n_blocks`` and ``name``: equal for two rows exactly if their normalised texts are equal."""
    rows, names = _named_blocks(docs, id_column, text_column, block_chars)
    level = (
        rows.select("row", F.size("keys").alias("n_blocks"), F.posexplode("keys").alias("place", "key"))
        .select("row", "n_blocks", "place", "key.*")
        .join(names, KEY)
        .select("row", "n_blocks", "place", "name")
    )
    longest = rows.agg(F.max(F.size("keys"))).first()[0] or 1
    done = [level.filter("n_blocks = 1")]
    span = 1  # blocks that one integer stands for
    while span < longest:
        half = lambda odd: F.max(F.when(F.col("place") % 2 == odd, F.col("name")))
        pairs = write_snapshot(
            level.filter(F.col("n_blocks") > span)
            .groupBy("row", "n_blocks", F.floor(F.col("place") / 2).alias("place"))
            .agg(half(0).alias("left"), F.coalesce(half(1), F.lit(-1)).alias("right")),
            name="pairs",
        )
        pair_names = _numbered(pairs.select("left", "right").distinct(), ["left", "right"], ["left", "right"])
        level = pairs.join(pair_names, ["left", "right"]).select("row", "n_blocks", "place", "name")
        span *= 2
        done.append(level.filter((F.col("n_blocks") > span // 2) & (F.col("n_blocks") <= span)))
    named = reduce(DataFrame.unionByName, done).select("row", "n_blocks", "name")
    return rows.select("row", "id", "text_sha256").join(named, "row")


def find_copies(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Which row of each group of equal texts stays: the one with the smallest id.

    One row per input row.  Texts are equal when they are identical after each run of white space became one space;
    a null text counts as empty.  Null ids come after all others.  Rows that repeat an id are told apart: exactly
    one row of a group has ``kept``.  Other columns are ignored, and an empty table gives an empty result.
    """
    rows = write_snapshot(identities(docs, id_column, text_column, block_chars), name="identities")
    order = F.struct(F.col("id").isNull().alias("last"), "id", "row")
    groups = rows.groupBy("n_blocks", "name").agg(F.min(order).alias("first"), F.count("*").alias("group_size"))
    return join_counted(rows, write_snapshot(groups, name="groups"), ["n_blocks", "name"], "group_size").select(
        F.col("id").alias(id_column), F.col("first.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows without exact copies: of equal texts the row with the smallest id stays.

    Null ids come last, and of rows that repeat an id and a text one stays.
    """
    def judge(rows: DataFrame, place: str) -> DataFrame:
        found = find_copies(rows.select(by_id(rows, place).alias("key"), "text"), "key")
        return found.select(F.col("key.place").alias(place), "kept")

    return keep_rows(docs, judge)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays in its place."""
    return find_copies(read_documents(spark, tables_dir, "doc_id", "text"))
