"""Ranked lexical search by sequential reads of impact-sorted lists (NRA: no random access).

Every query term has a list of the documents that hold it, highest impact first.  A query reads its lists from the top.
What it has read of a document is the least score it can have; the last impacts read bound what the rest can add.
Reading goes on until no other document can reach the best ones, ties included, and the scores of these are final.

Documents are dealt over tasks in blocks of bounded size, each with lists of its own under the statistics of the whole
corpus.  The best of a task's earlier blocks let the later ones stop sooner, and the best of all tasks are merged.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from oplabel.llm.texts import ROWS_AT_ONCE, read_documents, text_or_empty
from oplabel.sources.storage import write_snapshot
from oplabel.sources.tables import table_path

BEST = 10
#: Characters of query text that are searched for in one pass over the documents.
QUERY_CHARS = 1 << 23
#: List entries that a task holds at once.
ENTRIES_AT_ONCE = 1 << 20
TEXT_BYTES = 1 << 22
FIRST_READ = 128

#: Terms are runs of ASCII letters and digits and of all other characters from U+0080 on; A-Z count as lower case.
_FOLDED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def count_terms(text: bytes) -> Counter:
    """How often each term occurs in a whole UTF-8 text."""
    counts: Counter = Counter()
    folded, start = text.translate(_FOLDED), 0
    while start < len(folded):
        end = folded.find(b" ", start + TEXT_BYTES)
        end = len(folded) if end < 0 else end
        counts.update(folded[start:end].split())
        start = end
    return counts


def _lists(rows: list[tuple[list[int], list[int]]], side: int) -> pa.ListArray:
    offsets = np.cumsum([0, *[len(row[side]) for row in rows]], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array([v for row in rows for v in row[side]], pa.int32()))


def _occurrences(docs: DataFrame, numbers: dict[bytes, int], id_column: str, text_column: str) -> DataFrame:
    """Per document its number of terms, and the query terms it holds with their counts."""
    schema = T.StructType([
        T.StructField("id", docs.schema[id_column].dataType), T.StructField("n_terms", T.LongType()),
        T.StructField("terms", T.ArrayType(T.IntegerType())), T.StructField("counts", T.ArrayType(T.IntegerType())),
    ])
    arrow = to_arrow_schema(schema)
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part, rows, totals = batch.slice(start, ROWS_AT_ONCE), [], []
                for text in part.column(1):
                    counts = count_terms(text.as_py())
                    totals.append(counts.total())
                    held = counts.keys() & known.keys()
                    rows.append(([known[t] for t in held], [counts[t] for t in held]))
                columns = [part.column(0), pa.array(totals, pa.int64()), _lists(rows, 0), _lists(rows, 1)]
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return docs.select(docs[id_column], text_or_empty(docs, text_column).cast("binary")).mapInArrow(run, schema)


def term_weight(n_docs: int, n_holding: int) -> int:
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n_holding + 1)))


def best_of_lists(lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, best: int, floor: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The documents that may be among the ``best``, with their final scores.

    ``lists`` holds (documents, impacts) per term, by falling impact.  Only scores of at least ``floor`` matter.  All
    documents that tie with the last of the best are returned.
    """
    lower = np.zeros(n_docs, dtype=np.int64)
    seen = np.zeros((len(lists), n_docs), dtype=bool)
    done = [0] * len(lists)
    # What a document can still get from each list that it has not been seen in.
    ahead = np.array([impacts[0] if len(impacts) else 0 for _, impacts in lists], dtype=np.int64)
    reading, step = np.flatnonzero(ahead), FIRST_READ
    alive = np.zeros(0, dtype=np.int64)
    while len(reading):
        for i in reading:
            documents, impacts = lists[i]
            end = min(done[i] + step, len(documents))
            read = documents[done[i] : end]
            lower[read] += impacts[done[i] : end]
            seen[i, read] = True
            ahead[i] = impacts[end] if end < len(impacts) else 0
            done[i] = end
        step *= 4
        touched = np.flatnonzero(lower)
        if len(touched) >= best:
            floor = max(floor, int(np.partition(lower[touched], len(touched) - best)[len(touched) - best]))
        alive = touched[lower[touched] + ahead.sum() >= floor]
        missing = ~seen[:, alive] & (ahead > 0)[:, None]
        reachable = lower[alive] + ahead @ missing >= floor
        alive, missing = alive[reachable], missing[:, reachable]
        # An unseen document may still get in, or a score of the best is open in these lists.
        reading = np.flatnonzero(ahead if ahead.sum() >= floor else missing.any(axis=1))
    alive = alive[lower[alive] >= floor]
    return alive, lower[alive]


def _search_blocks(
    held: DataFrame, queries: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int, best: int
) -> DataFrame:
    """The best documents of each task for every query, by the query's position."""
    schema = T.StructType([
        T.StructField("query", T.IntegerType()), T.StructField("id", held.schema["id"].dataType), T.StructField("score", T.LongType()),
    ])
    arrow = to_arrow_schema(schema)
    shared = held.sparkSession.sparkContext.broadcast((queries, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        found: list[list[tuple]] = [[] for _ in queries]

        def search(block: pa.Table) -> None:
            terms, counts = (block.column(c).combine_chunks() for c in ("terms", "counts"))
            sizes = terms.value_lengths().to_numpy(zero_copy_only=False)
            document = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
            terms, counts = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
            length = 10 + 90 * block.column("n_terms").to_numpy() * n_docs // n_terms
            impact = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * length[document]))
            order = np.lexsort((-impact, terms))
            document, impact = document[order], impact[order]
            starts = np.searchsorted(terms[order], np.arange(len(weights) + 1))
            ids = block.column("id")
            for query, wanted in enumerate(queries):
                lists = [(document[starts[t] : starts[t + 1]], impact[starts[t] : starts[t + 1]]) for t in wanted]
                leaders = found[query]
                at, scores = best_of_lists(lists, len(sizes), best, -leaders[-1][0] if len(leaders) == best else 1)
                fresh = zip((-scores).tolist(), ids.take(pa.array(at)).to_pylist())
                leaders += [(score, i is None, i if i is not None else 0) for score, i in fresh]
                found[query] = sorted(leaders)[:best]

        waiting: list[pa.RecordBatch] = []
        entries = 0
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                waiting.append(part)
                entries += len(part.column(2).flatten())
                if entries >= ENTRIES_AT_ONCE:
                    search(pa.Table.from_batches(waiting))
                    waiting, entries = [], 0
        if waiting:
            search(pa.Table.from_batches(waiting))
        rows = [(query, None if no_id else i, -score) for query, leaders in enumerate(found) for score, no_id, i in leaders]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*rows), arrow)], schema=arrow)

    return held.mapInArrow(run, schema)


def search(
    docs: DataFrame, queries: DataFrame, best: int = BEST, id_column: str = "doc_id", text_column: str = "text",
    query_id: str = "item_id", query_text: str = "text",
) -> DataFrame:
    """Each query's ``best`` highest-scoring documents as (query id, rank, document id, score).

    A query is the set of terms of its text; rows that repeat a query id ask one query together.  Documents without a
    query term are never listed, so a null or empty text on either side gives no rows.  Equal scores are ranked by
    ascending document id, null last, and rows that repeat an id are ranked each.  All documents are searched, in one
    pass for every ``QUERY_CHARS`` of query text.
    """
    asked = queries.select(queries[query_id].alias("query_id"), text_or_empty(queries, query_text).alias("text"))
    passes = max(1, math.ceil((asked.agg(F.sum(F.length("text"))).first()[0] or 0) / QUERY_CHARS))
    found = [
        _search_pass(docs, asked.filter(F.pmod(F.xxhash64("query_id"), F.lit(passes)) == i), best, id_column, text_column)
        for i in range(passes)
    ]
    return reduce(DataFrame.unionByName, found).select(
        F.col("query_id").alias(query_id), "rank", F.col("id").alias(id_column), "score"
    )


def _search_pass(docs: DataFrame, asked: DataFrame, best: int, id_column: str, text_column: str) -> DataFrame:
    terms_of: dict = {}
    for row in asked.collect():
        terms_of.setdefault(row.query_id, set()).update(count_terms(row.text.encode()))
    numbers = {term: i for i, term in enumerate(sorted(set().union(*terms_of.values())))}
    held = write_snapshot(_occurrences(docs, numbers, id_column, text_column), name="query-terms")
    n_docs, n_terms = held.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    weights = np.zeros(len(numbers), dtype=np.int64)
    for term, holding in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = term_weight(n_docs, holding)
    queries = [np.array(sorted(numbers[t] for t in terms), dtype=np.int64) for terms in terms_of.values()]
    local = _search_blocks(held.filter(F.size("terms") > 0), queries, weights, n_docs, n_terms or 1, best)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = local.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
    names = docs.sparkSession.createDataFrame(
        [(i, name) for i, name in enumerate(terms_of)], T.StructType([T.StructField("query", T.IntegerType()), asked.schema["query_id"]])
    )
    return ranked.join(F.broadcast(names), "query")


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents closest to each benchmark item."""
    items = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return search(read_documents(spark, tables_dir, "doc_id", "text"), items)
