"""Language identification by error-correcting output codes.

Every language gets a codeword of bits.  For each bit a binary classifier over the byte n-grams of a text learns whether
the text's language has it.  A text gets the language whose codeword is nearest to the classifiers' answers, even if
some of them err.  Each answer counts by how well its classifier does on that language.  Texts with another codeword
nearly as close are flagged as ambiguous.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from oplabel.llm.texts import ROWS_AT_ONCE, read_documents, text_or_empty

BUCKET_BITS = 12
BUCKETS = 1 << BUCKET_BITS
TRAINING_TEXTS = 3000
EPOCHS = 12
LEARNING_RATE = 4.0
TEXTS_PER_STEP = 16
#: Up to this many languages, every way to split them in two is a bit of the code.
ALL_SPLITS_UP_TO = 5
#: A text is ambiguous if its language is less than this much likelier than the next one.
AMBIGUOUS_BELOW = 0.2
UNDETERMINED = "und"
HELD_OUT, HELD_OUT_OF = 2, 4
BLOCK_BYTES = 1 << 20

#: Bytes of letters as they count: A-Z in lower case, all other ASCII characters as spaces.
_FOLDED = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256)).lower()
_ASCII_LETTER = re.compile(b"[A-Za-z]")


def has_letter(text: bytes) -> bool:
    return bool(_ASCII_LETTER.search(text)) or (not text.isascii() and any(map(str.isalpha, text.decode("utf-8", "replace"))))


def features(text: bytes) -> np.ndarray:
    """The square roots of the shares of a whole text's hashed runs of two, three and four bytes."""
    counts = np.zeros(BUCKETS, dtype=np.int64)
    folded = b" " + text.translate(_FOLDED) + b" "
    for start in range(0, len(folded) - 1, BLOCK_BYTES):
        codes = np.frombuffer(folded, np.uint8, min(BLOCK_BYTES + 3, len(folded) - start), start).astype(np.uint32)
        run = codes
        for size in (2, 3, 4):
            run = run[:-1] * np.uint32(0x01000193) + codes[size - 1 :]
            mixed = run[:BLOCK_BYTES] * np.uint32(0x9E3779B1 + 2 * size)
            counts += np.bincount(mixed >> np.uint32(32 - BUCKET_BITS), minlength=BUCKETS)
    return np.sqrt(counts / counts.sum()).astype(np.float32)


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """A row of +1 and -1 per language.  Few languages get every split in two, more the best of many random codes."""
    if n <= ALL_SPLITS_UP_TO:
        splits = np.arange(1, 1 << max(0, n - 1))
        return np.stack([np.ones(len(splits), int), *[1 - 2 * (splits >> i & 1) for i in range(n - 1)]][:n]) if n else np.zeros((0, 0), int)
    rng, found, widest = np.random.default_rng(seed), None, -1
    for _ in range(50):
        code = rng.choice([-1, 1], (n, 10 * int(np.ceil(np.log2(n)))))
        code = code[:, np.abs(code.sum(axis=0)) < n]
        apart = (code.shape[1] - code @ code.T) // 2
        nearest = int(apart[~np.eye(n, dtype=bool)].min())
        if nearest > widest:
            found, widest = code, nearest
    return found


class Model(NamedTuple):
    """What training learns: a classifier per column of ``weights``, and how far each language trusts each of them."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def chances(self, texts: np.ndarray) -> np.ndarray:
        """Each text's probability per language, from the weighted loss between the answers and the codewords."""
        answers = texts @ self.weights + self.bias
        loss = np.logaddexp(0, -answers[:, None, :] * self.code[None]) * self.trust[None]
        distance = loss.sum(axis=2)
        likely = np.exp(distance.min(axis=1, keepdims=True) - distance)
        return likely / likely.sum(axis=1, keepdims=True)


def train(texts: np.ndarray, languages: list[str], seed: int = 1) -> Model:
    """Train all classifiers together by stochastic gradient descent on the logistic loss."""
    names = sorted(set(languages))
    own = np.searchsorted(names, languages) if names else np.zeros(0, int)
    code = codewords(len(names))
    wanted = code[own].astype(np.float32)
    rng = np.random.default_rng(seed)
    weights, bias = np.zeros((BUCKETS, code.shape[1]), np.float32), np.zeros(code.shape[1], np.float32)
    steps, done = EPOCHS * -(-len(texts) // TEXTS_PER_STEP), 0
    for _ in range(EPOCHS):
        for chosen in np.array_split(rng.permutation(len(texts)), max(1, -(-len(texts) // TEXTS_PER_STEP))):
            rate = LEARNING_RATE * (1 - done / max(1, steps))
            done += 1
            x, y = texts[chosen], wanted[chosen]
            pull = y / (1 + np.exp(y * (x @ weights + bias))) / max(1, len(chosen))
            weights += rate * x.T @ pull
            bias += rate * 0.1 * pull.sum(axis=0)
    right = (texts @ weights + bias) * wanted > 0
    trust = np.stack([right[own == i].mean(axis=0) for i in range(len(names))]) if names else np.zeros(code.shape)
    return Model(names, code, weights, bias, trust)


def held_out(doc_id: Column) -> Column:
    """Rows that training never sees: a quarter of all ids."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % HELD_OUT_OF == HELD_OUT


def train_on(
    docs: DataFrame, max_texts: int = TRAINING_TEXTS, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang"
) -> Model:
    """Train on at most ``max_texts`` texts outside the held-out quarter, about as many of each language.

    A hash of the id chooses them: scaled by the size of its language, it tells a row's rank there.  Rows without an
    id, a language or a text teach nothing, and of rows that repeat an id one does.  Only the chosen texts' features
    reach the driver.
    """
    rows = docs.select(docs[id_column].alias("id"), docs[language_column].cast("string").alias("lang"), docs[text_column].cast("string").alias("text"))
    rows = rows.filter(F.col("id").isNotNull() & F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("id")))
    sizes = rows.groupBy("lang").agg(F.count("*").alias("n"))
    draw = F.shiftrightunsigned(F.xxhash64("id"), 11).cast("double") * F.col("n")
    chosen = rows.select("id", "lang").join(sizes, "lang").orderBy(draw, "id", "lang").limit(max_texts).select("id").distinct()
    texts = rows.join(F.broadcast(chosen), "id").groupBy("id").agg(F.min(F.struct("lang", "text")).alias("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                found = [features(text.as_py()).astype(np.float16).tobytes() for text in part.column(2)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(found, pa.binary())], names=["id", "lang", "features"])

    schema = T.StructType([T.StructField("id", docs.schema[id_column].dataType), T.StructField("lang", T.StringType()), T.StructField("features", T.BinaryType())])
    found = sorted(texts.select("id", "row.lang", F.col("row.text").cast("binary").alias("text")).mapInArrow(run, schema).collect())
    matrix = np.frombuffer(b"".join(r.features for r in found), np.float16).reshape(-1, BUCKETS).astype(np.float32)
    return train(matrix, [r.lang for r in found])


def identify(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row's ``lang_pred``, its probability ``score``, and whether it is ``ambiguous``, from its whole text alone.

    One row per input row, repeated rows included.  Texts that are null or have no letter are ``und`` with score 0, and
    so is everything if the model knows no language.
    """
    schema = T.StructType([
        T.StructField(id_column, docs.schema[id_column].dataType), T.StructField("lang_pred", T.StringType()),
        T.StructField("score", T.DoubleType()), T.StructField("ambiguous", T.BooleanType()),
    ])
    arrow = to_arrow_schema(schema)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                texts = [text.as_py() for text in part.column(1)]
                rows: list[tuple] = [(UNDETERMINED, 0.0, False)] * len(texts)
                lettered = [i for i, text in enumerate(texts) if model.languages and has_letter(text)]
                if lettered:
                    chances = model.chances(np.stack([features(texts[i]) for i in lettered]))
                    first = chances.argmax(axis=1)
                    ranked = np.sort(np.pad(chances, ((0, 0), (1, 0))), axis=1)
                    unsure = ranked[:, -1] - ranked[:, -2] < AMBIGUOUS_BELOW
                    for i, language, chance, doubt in zip(lettered, first, ranked[:, -1], unsure):
                        rows[i] = (model.languages[language], float(chance), bool(doubt))
                columns = [pa.array(values, field.type) for values, field in zip(zip(*rows), list(arrow)[1:])]
                yield pa.RecordBatch.from_arrays([part.column(0).cast(arrow[0].type), *columns], schema=arrow)

    return docs.select(docs[id_column], text_or_empty(docs, text_column).cast("binary").alias("_text")).mapInArrow(run, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from those outside the held-out quarter."""
    docs = read_documents(spark, tables_dir, "doc_id", "text", "lang")
    return identify(docs, train_on(docs)).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous")
