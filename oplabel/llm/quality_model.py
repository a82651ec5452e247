"""A text quality classifier from subword embeddings.

Every word and every run of three or four bytes within a word has a learned vector, found by hashing.  A text is the
average of its vectors, and a softmax layer turns that into the probability of good quality.  The vectors and the
layer are trained together by stochastic gradient descent on a bounded sample of labelled texts.

To score a text only the difference of the two outputs matters, and it is linear in the average.  So a trained model
folds into one number per hash bucket, and scoring adds up the numbers of a text's features.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from oplabel.llm.texts import ROWS_AT_ONCE, keep_rows, read_documents, text_or_empty
from oplabel.sources.tables import table_path

BUCKET_BITS = 18
DIMENSIONS = 16
TRAINING_TEXTS = 6000
EPOCHS = 5
LEARNING_RATE = 0.5
THRESHOLD = 0.3
HELD_OUT_OF = 5
BLOCK_BYTES = 1 << 22

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_MULTIPLIER = np.uint32(0x01000193)


def _bucket(hashes: np.ndarray, kind: int) -> np.ndarray:
    mixed = (hashes + np.uint32(kind * 0x9E3779B1 & 0xFFFFFFFF)) * np.uint32(0x85EBCA6B)
    mixed ^= mixed >> np.uint32(15)
    return ((mixed * np.uint32(0xC2B2AE35)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int32)


def features(text: bytes) -> Iterator[np.ndarray]:
    """The hash buckets of a text's words and of the byte runs within them, in blocks of bounded size.

    A run may take in the white space before or after a word, which tells word ends from middles.  Each pair of
    neighbouring words adds one of two buckets, for a repeated and for a new word.
    """
    start = 0
    while start < len(text):
        end = start + BLOCK_BYTES
        if end < len(text):
            end = max(text.rfind(b" ", start + 1, end), text.rfind(b"\n", start + 1, end)) + 1 or end
        codes = np.frombuffer(b" " + text[start:end] + b" ", dtype=np.uint8)
        start = end
        space = _SPACE[codes]
        wide = codes.astype(np.uint32) + np.uint32(1)
        pairs = wide[:-1] * _MULTIPLIER + wide[1:]
        threes = pairs[:-1] * _MULTIPLIER + wide[2:]
        fours = threes[:-1] * _MULTIPLIER + wide[3:]
        inner = ~space[1:-1]
        yield _bucket(threes[inner], 3)
        yield _bucket(fours[inner[:-1] & inner[1:]], 4)
        begins = np.flatnonzero(space[:-1] & ~space[1:]) + 1
        if len(begins):
            place = np.arange(len(codes), dtype=np.uint32) - np.repeat(
                np.append(0, begins), np.diff(np.append(np.append(0, begins), len(codes)))
            ).astype(np.uint32)
            signed = np.where(space, np.uint32(0), (wide * wide + np.uint32(77)) * (place * np.uint32(2) + np.uint32(1)) * _MULTIPLIER)
            words = np.add.reduceat(signed ^ (signed >> np.uint32(13)), begins, dtype=np.uint32)
            yield _bucket(words, 1)
            yield _bucket((words[1:] == words[:-1]).astype(np.uint32), 2)


def feature_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of a text and how often each occurs."""
    blocks = [np.zeros(0, dtype=np.int32), *features(text.encode("utf-8", "replace"))]
    buckets, counts = np.unique(np.concatenate(blocks), return_counts=True)
    return buckets, counts.astype(np.int32)


def train(
    examples: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = EPOCHS, rate: float = LEARNING_RATE, seed: int = 1
) -> np.ndarray:
    """Learn from (buckets, counts, label) examples; return the folded model.

    The last entry is the bias, which alone scores a text without features.  Without examples every score is 0.5.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((DIMENSIONS, 2), dtype=np.float32), np.zeros(2, dtype=np.float32)
    done, steps = 0, max(1, epochs * len(examples))
    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            buckets, counts, label = examples[i]
            now = rate * (1 - done / steps)
            done += 1
            shares = (counts / max(1, counts.sum())).astype(np.float32)
            hidden = shares @ vectors[buckets]
            scores = hidden @ output + bias
            chance = np.exp(scores - scores.max())
            error = chance / chance.sum()
            error[label] -= 1
            back = output @ error
            output -= now * np.outer(hidden, error)
            bias -= now * 0.1 * error
            # Every feature of the text moves alike, whatever its share: rare telling words learn as fast as others.
            vectors[buckets] -= now * np.minimum(1, shares * len(shares))[:, None] * back
    return np.append(vectors @ (output[:, 1] - output[:, 0]), bias[1] - bias[0]).astype(np.float32)


def score(text: str, model: np.ndarray) -> float:
    """The probability that a whole text is of good quality."""
    total, count = 0.0, 0
    for buckets in features(text.encode("utf-8", "replace")):
        total += float(model[buckets].sum(dtype=np.float64))
        count += len(buckets)
    return float(1 / (1 + np.exp(-(total / max(1, count) + float(model[-1])))))


def held_out(doc_id: Column) -> Column:
    """Rows that training never sees: a fifth of all ids."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % HELD_OUT_OF == 0


def train_on(
    docs: DataFrame, labels: DataFrame, max_texts: int = TRAINING_TEXTS, id_column: str = "doc_id",
    text_column: str = "text", label_column: str = "quality",
) -> np.ndarray:
    """Train on at most ``max_texts`` labelled texts outside the held-out fifth, chosen by a hash of their ids.

    Only the chosen texts' feature counts reach the driver.  Rows without an id or a label of 0 or 1 teach nothing.
    """
    chosen = (
        labels.select(labels[id_column].alias("_id"), labels[label_column].cast("int").alias("_label"))
        .filter(F.col("_id").isNotNull() & F.col("_label").isin(0, 1) & ~held_out(F.col("_id")))
        .orderBy(F.xxhash64("_id"), "_id", "_label").limit(max_texts)
    )
    texts = docs.select(docs[id_column].alias("_id"), text_or_empty(docs, text_column).alias("_text")).join(
        F.broadcast(chosen), "_id"
    )
    schema = T.StructType([
        T.StructField("_id", docs.schema[id_column].dataType), T.StructField("_label", T.IntegerType()),
        T.StructField("buckets", T.ArrayType(T.IntegerType())), T.StructField("counts", T.ArrayType(T.IntegerType())),
    ])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                found = [feature_counts(text.as_py()) for text in part.column(2)]
                columns = [pa.array(values, field.type) for values, field in zip(zip(*found), list(arrow)[2:])]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *columns], schema=arrow)

    table = texts.select("_id", "_label", "_text").mapInArrow(run, schema).toArrow()
    buckets, counts, found_labels = (table.column(c) for c in ("buckets", "counts", "_label"))
    order = pc.sort_indices(table.column("_id")).to_pylist()
    model = train([(buckets[i].values.to_numpy(), counts[i].values.to_numpy(), found_labels[i].as_py()) for i in order])
    # The examples are of no more use, and the process lives on.
    del table, buckets, counts, found_labels
    pa.default_memory_pool().release_unused()
    return model


def score_texts(docs: DataFrame, model: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row's ``score`` from its whole text alone; null and empty texts get the model's bias as theirs."""
    schema = T.StructType([T.StructField(id_column, docs.schema[id_column].dataType), T.StructField("score", T.DoubleType())])
    arrow = to_arrow_schema(schema)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([score(text.as_py(), shared.value) for text in batch.column(1)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], schema=arrow)

    return docs.select(docs[id_column], text_or_empty(docs, text_column)).mapInArrow(run, schema)


def classify(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Train on the labels and score every row: ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.3 on).

    One row per input row, repeated rows included.  Ids, languages, sources and labels are never part of a score.
    """
    model = train_on(docs, labels, id_column=id_column, text_column=text_column)
    return score_texts(docs, model, id_column, text_column).select(
        id_column, held_out(F.col(id_column)).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def drop_poor(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows that the classifier predicts to be of good quality.

    Each row is judged by its own text, whatever its id.
    """
    model = train_on(docs, labels)
    return keep_rows(docs, lambda rows, place: score_texts(rows, model, place).select(place, (F.col("score") >= THRESHOLD).alias("kept")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return classify(read_documents(spark, tables_dir, "doc_id", "text"), labels)
