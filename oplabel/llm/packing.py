"""Packing documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum of squared lengths).  A piece of a
document needs some of each, and all of it follows from the piece's length.  So the plan is made from a histogram
of lengths, which has at most as many entries as a sequence has tokens, however large the corpus.  Bins with the
same room left are handled together.  Each piece then looks up its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import base64
import functools
import math
import os
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from oplabel.llm.texts import ROWS_AT_ONCE, read_documents, text_or_empty
from oplabel.sources.storage import write_snapshot

SEQUENCE_TOKENS = 2048
END_ID = 0
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
END_OF_TEXT = "<|endoftext|>"


class Capacity(NamedTuple):
    """What one sequence holds.  The defaults for documents and attention leave tokens as the only binding limit."""

    tokens: int = SEQUENCE_TOKENS
    documents: int | None = None
    attention: int | None = None

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], dtype=np.int64)

    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(int(self.vector()[2])))


class Run(NamedTuple):
    """Pieces of one length, from one rank on: each goes to the next sequence, at the same offset."""

    length: int
    rank: int
    sequence: int
    offset: int


def _plan(counts: dict[int, int], capacity: Capacity, criterion: str) -> tuple[int, list[Run]]:
    full = capacity.vector()
    room = np.zeros((256, 3), dtype=np.int64)  # of each kind of open bin
    amount = np.zeros(256, dtype=np.int64)  # open bins of that kind
    ranges: list[list[tuple[int, int]]] = []  # their (first sequence, count)
    kinds: dict[tuple, int] = {}
    runs: list[Run] = []
    n_sequences = 0

    def put_back(left: np.ndarray, first: int, count: int) -> None:
        nonlocal room, amount
        # Room for more documents than tokens, or more attention than tokens squared, is of no use.
        left = np.minimum(left, [left[0], left[0], left[0] ** 2])
        if left.min() <= 0 or not count:
            return
        kind = kinds.setdefault(tuple(left.tolist()), len(ranges))
        if kind == len(ranges):
            ranges.append([])
            if kind == len(amount):
                room, amount = np.concatenate([room, np.zeros_like(room)]), np.concatenate([amount, np.zeros_like(amount)])
            room[kind] = left
        ranges[kind].append((first, count))
        amount[kind] += count

    for length in sorted(counts, reverse=True):
        item, rank, end = np.array([length, 1, length**2]), 0, counts[length]
        while rank < end:
            open_kinds = np.flatnonzero((amount[: len(ranges)] > 0) & (room[: len(ranges)] >= item).all(axis=1))
            if not len(open_kinds):
                each = int((full // item).min())
                for per_bin, n_bins in ((each, (end - rank) // each), ((end - rank) % each, 1)):
                    if per_bin and n_bins:
                        for place in range(per_bin):
                            runs.append(Run(length, rank, n_sequences, place * length))
                            rank += n_bins
                        put_back(full - per_bin * item, n_sequences, n_bins)
                        n_sequences += n_bins
                break
            left = room[open_kinds] / full
            if criterion == "norm":
                best = open_kinds[np.argmin(np.linalg.norm(left - item / full, axis=1))]
            else:
                best = open_kinds[np.argmax(left @ (item / full * [2.0, 0.5, 1.0]))]
            first, count = ranges[best].pop()
            used = min(count, end - rank)
            if used < count:
                ranges[best].append((first + used, count - used))
            amount[best] -= used
            runs.append(Run(length, rank, first, int(capacity.tokens - room[best][0])))
            put_back(room[best] - item, first, used)
            rank += used
    return n_sequences, runs


def plan_sequences(counts: dict[int, int], capacity: Capacity = Capacity()) -> tuple[int, list[Run]]:
    """How many sequences hold the given number of pieces of each length, and where each run of pieces goes.

    The longest pieces are placed first.  Of the bins with room in every dimension, one criterion takes the bin with
    the smallest norm of what is left, the other the largest weighted dot product; the better plan is returned.
    """
    return min((_plan(counts, capacity, criterion) for criterion in ("norm", "dot")), key=lambda plan: plan[0])


@functools.cache
def load_encoder(tokenizer_dir: str) -> tiktoken.Encoding:
    """The 50k byte-pair vocabulary: the same ids as ``byte_bpe_50k.json`` gives, in a fraction of the time."""
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    special = {END_OF_TEXT: len(ranks)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def encode(text: str, tokenizer_dir: str) -> np.ndarray:
    """A document's token ids, closed by ``END_ID``."""
    ids = load_encoder(tokenizer_dir).encode_to_numpy(text, allowed_special="all")
    return np.append(ids, END_ID).astype("<u4")


def cut(n_tokens: int, longest: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: all of the greatest length but the first, which takes the rest."""
    first = n_tokens % longest or min(n_tokens, longest)
    return [(0, first), *((start, longest) for start in range(first, n_tokens, longest))]


def tokenized_pieces(
    docs: DataFrame, tokenizer_dir: str, longest: int, id_column: str, text_column: str, keep_ids: bool
) -> DataFrame:
    """The pieces of all documents.  ``rank`` numbers those of one length that the same task made."""
    schema = T.StructType([
        T.StructField(id_column, docs.schema[id_column].dataType), T.StructField("piece", T.IntegerType()),
        *[T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32", "task", "rank")],
        *([T.StructField("ids", T.ArrayType(T.IntegerType()))] if keep_ids else []),
    ])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(longest + 1, dtype=np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = []
                for doc_id, text in zip(*(column.to_pylist() for column in batch.slice(at, ROWS_AT_ONCE).columns)):
                    ids = encode(text, tokenizer_dir)
                    for piece, (start, length) in enumerate(cut(len(ids), longest)):
                        part = ids[start : start + length]
                        row = (doc_id, piece, start, length, zlib.crc32(part.tobytes()), task, int(seen[length]))
                        rows.append((*row, part.astype(np.int32)) if keep_ids else row)
                        seen[length] += 1
                columns = [pa.array(values, field.type) for values, field in zip(zip(*rows), arrow)]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return docs.select(docs[id_column], text_or_empty(docs, text_column)).mapInArrow(run, schema)


def pack(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    capacity: Capacity = Capacity(),
    id_column: str = "doc_id",
    text_column: str = "text",
    keep_ids: bool = True,
) -> DataFrame:
    """Pack every document into sequences; one row per piece, with its sequence and its offset there.

    Only documents longer than a sequence are cut.  A null or empty text is the single end token.  Rows that repeat
    an id are packed each; other columns are ignored; an empty table gives no rows.  ``tokenizer_dir`` must be
    readable on every executor and defaults to the environment variable TOKENIZER_DIR.  With ``keep_ids`` a row
    carries its token ids, so sorting a sequence's rows by offset and joining their ids gives the training example.
    """
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = write_snapshot(
        tokenized_pieces(docs, tokenizer_dir, capacity.longest_piece(), id_column, text_column, keep_ids), name="pieces"
    )
    by_task = write_snapshot(pieces.groupBy("task", "length").count(), name="piece-lengths")
    counts = {row.length: row.n for row in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    _, runs = plan_sequences(counts, capacity)
    runs.sort()
    plan = np.array(runs, dtype=np.int64).reshape(-1, 4)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("task", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length, rank):
        import pandas as pd

        wide = np.int64(1) << 44
        found = np.searchsorted(plan[:, 0] * wide + plan[:, 1], length.to_numpy() * wide + rank.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": plan[found, 2] + rank.to_numpy() - plan[found, 1], "offset": plan[found, 3]})

    placed = pieces.join(before, ["task", "length"]).withColumn("place", place("length", F.col("rank") + F.col("before")))
    columns = [id_column, "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"]
    return placed.select(*columns, *(["ids"] if keep_ids else []))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens."""
    return pack(read_documents(spark, tables_dir, "doc_id", "text"), keep_ids=False)
