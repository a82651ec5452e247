"""Linking all documents whose word shingles overlap by a Jaccard similarity of 0.8 or more.

Candidates come from PartEnum signatures.  The domain of shingles is cut into partitions, and a set's signatures are
the contents of its partitions.  Sets with n shingles each and a similarity of 0.8 differ in at most n / 4 shingles,
which touch at most n / 4 partitions; so if a set fills more partitions than that, one of them is equal in both.
Partitions are counted per band of set sizes, and sets near the edge of a band are signed for the next one too.

Groups that share a signature can be large, so they aren't turned into pairs.  Parity sketches bound the difference of
two sets from below, and each group proposes only pairs that would join two components.  Proposals are checked
against the whole texts, components grow, and groups in which a proposal failed propose more pairs, until no untested
pair could be a link.  Groups too large for a task are compared in blocks.  The result is the same as that of comparing every document with every other.

Shingles and sets are identified by 64-bit hashes.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from oplabel.llm.texts import keep_rows, read_documents, text_or_empty
from oplabel.sources.storage import write_snapshot

SHINGLE_WORDS = 5
BAND_RATIO = 1.5
#: Sketches that a task compares at once.
BLOCK_BYTES = 1 << 25
#: Each round tests this many times more pairs between two components that are not linked yet.
MORE_TRIES = 8

_U = np.uint64
_rng = np.random.default_rng(20240229)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = _rng.integers(0, 2**64, 256, dtype=np.uint64)
_ODD = _rng.integers(0, 2**64, 64, dtype=np.uint64) | _U(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(32))) * _ODD[0]
    x = (x ^ (x >> _U(29))) * _ODD[1]
    return x ^ (x >> _U(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_BASE = int(_ODD[2])
_USUAL_BYTES = 1 << 17
_UP, _DOWN = _powers(_BASE, _USUAL_BYTES), _powers(pow(_BASE, -1, 2**64), _USUAL_BYTES)


def _words(text: bytes) -> np.ndarray:
    """A hash of every word: the difference of running sums at its ends, moved to the origin."""
    codes = np.frombuffer(text, dtype=np.uint8)
    up, down = (_UP, _DOWN) if len(codes) < _USUAL_BYTES else (
        _powers(_BASE, len(codes)), _powers(pow(_BASE, -1, 2**64), len(codes))
    )
    sums = np.cumsum(_BYTE[codes] * up[: len(codes)], dtype=np.uint64)
    space = _SPACE[codes]
    edges = np.flatnonzero(space[1:] != space[:-1])  # the last byte before each word, and each word's last
    before, last = edges[::2], edges[1::2]
    return _mix((sums[last] - sums[before]) * down[before] + (last - before).astype(np.uint64))


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])]


def shingles(text: str) -> np.ndarray:
    """The distinct five-word shingles of a text, as sorted hashes; a shorter text is one shingle, an empty one none.

    A-Z count as lower case, and words are parted by ASCII white space.
    """
    words = _words(b" " + text.encode("utf-8", "replace").lower() + b" ")
    if not len(words):
        return words
    size = min(SHINGLE_WORDS, len(words))
    count = len(words) - size + 1
    total = np.full(count, _U(size), dtype=np.uint64)
    for k in range(size):
        total = total * _ODD[3] + words[k : k + count]
    return _distinct(_mix(total))


def set_key(found: np.ndarray) -> int:
    """One number for a set of shingles."""
    return int.from_bytes(blake2b(found.tobytes(), digest_size=8).digest(), signed=True)


#: The smallest set of each size band.
BAND_STARTS = [int(np.ceil(BAND_RATIO**band)) for band in range(80)]


def bands(n: int) -> list[int]:
    """The size bands in which a set of n shingles is signed: its own, and the next if a similar set may lie there."""
    own = bisect_right(BAND_STARTS, n) - 1
    return [own, own + 1] if 5 * n >= 4 * BAND_STARTS[own + 1] else [own]


def _partitions(band: int) -> int:
    """Enough partitions for every set of the band to fill more than a quarter of its size, with ample room for chance."""
    largest = BAND_STARTS[band + 1]
    per_partition = 3 if largest > 160 else 2 if largest > 64 else 1
    return largest // per_partition + 1 if largest > 24 else 2**32 - 1


def signatures(found: np.ndarray) -> np.ndarray:
    """Numbers of which similar sets share at least one.

    Of all its partitions a set signs the n / 4 + 1 fullest.  At most n / 4 differ in a similar set, so the first one in
    this order that both sets have is signed by both.
    """
    out = []
    for band in bands(len(found)):
        mixed = np.sort(_mix(found ^ _ODD[5 + band % 50]))
        partition = ((mixed >> _U(32)) * _U(_partitions(band))) >> _U(32)
        starts = np.flatnonzero(partition[1:] != partition[:-1]) + 1
        starts = np.concatenate([[0], starts, [len(found)]])
        sizes, starts = np.diff(starts), starts[:-1]
        content = _mix(np.add.reduceat(mixed, starts) + partition[starts] * _ODD[60] + _U(band))
        fullest_first = (_U(1 << 16) - np.minimum(sizes, 1 << 16).astype(np.uint64)) << _U(47) | content >> _U(17)
        out.append(content[np.argsort(fullest_first)[: len(found) // 4 + 1]])
    return np.concatenate(out).view(np.int64) if out else np.zeros(0, dtype=np.int64)


def sketch(found: np.ndarray) -> bytes:
    """Bits that each shingle flips one of: two sketches never differ in more bits than the sets do in shingles."""
    n_bits = max(64, 1 << int(4 * len(found) - 1).bit_length())
    flips = np.bincount((_mix(found ^ _ODD[61]) % _U(n_bits)).astype(np.int64), minlength=n_bits) & 1
    return np.packbits(flips.astype(np.uint8), bitorder="little").tobytes()


def _sets(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    schema = T.StructType([
        T.StructField("id", docs.schema[id_column].dataType), T.StructField("n", T.LongType()),
        T.StructField("set", T.LongType()), T.StructField("sketch", T.BinaryType()),
    ])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                found = shingles(text.as_py())
                rows.append((len(found), set_key(found), sketch(found)) if len(found) else (0, None, None))
            columns = [pa.array(values, field.type) for values, field in zip(zip(*rows), list(arrow)[1:])]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], schema=arrow)

    return docs.select(docs[id_column], text_or_empty(docs, text_column)).mapInArrow(run, schema)


def _signed(docs: DataFrame, text_column: str) -> DataFrame:
    """(signature, set) rows; a task signs each distinct set once."""
    arrow = pa.schema([("signature", pa.int64()), ("set", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            keys, signed = [], []
            for text in batch.column(0):
                found = shingles(text.as_py())
                if len(found) and (key := set_key(found)) not in seen:
                    seen.add(key)
                    signed.append(signatures(found))
                    keys.append(np.full(len(signed[-1]), key, dtype=np.int64))
            if keys:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(signed)), pa.array(np.concatenate(keys))], schema=arrow)

    return docs.select(text_or_empty(docs, text_column)).mapInArrow(run, "signature long, set long")


def _groups(signed: DataFrame) -> DataFrame:
    """(group, set) rows: every collection of sets that share a signature, once however many signatures it shares."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
        if not parts:
            return
        signature, key = (np.concatenate(column) for column in zip(*parts))
        order = np.argsort(signature)
        signature, key = signature[order], key[order]
        same = signature[1:] == signature[:-1]
        kept = np.append(False, same) | np.append(same, False)
        signature, key = signature[kept], key[kept]
        order = np.lexsort((key, signature))
        signature, key = signature[order], key[order]
        fresh = np.append(True, (signature[1:] != signature[:-1]) | (key[1:] != key[:-1]))[: len(key)]
        signature, key = signature[fresh], key[fresh]
        starts = np.flatnonzero(np.append(True, signature[1:] != signature[:-1])[: len(key)])
        sizes = np.diff(np.append(starts, len(key)))
        if not (sizes > 1).any():
            return
        members = _mix(np.add.reduceat(_mix(key.view(np.uint64)), starts) + sizes.astype(np.uint64))
        first = np.zeros(len(starts), dtype=bool)
        first[np.unique(members, return_index=True)[1]] = True
        chosen = np.repeat(first & (sizes > 1), sizes)
        group = np.repeat(members, sizes)[chosen].view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(group), pa.array(key[chosen])], names=["group", "set"])

    return signed.repartition("signature").mapInArrow(run, "group long, set long").distinct()


def _folded(sketches: list[bytes]) -> np.ndarray:
    """Sketches as rows of equal length: a longer one is halved by xor, which keeps its bound."""
    least = min(map(len, sketches))
    rows = np.zeros((len(sketches), least // 8), dtype=np.uint64)
    for i, s in enumerate(sketches):
        rows[i] = np.bitwise_xor.reduce(np.frombuffer(s, dtype=np.uint64).reshape(-1, least // 8), axis=0)
    return rows


def _closest(root: np.ndarray, apart: np.ndarray, most: int) -> np.ndarray:
    """Positions of the smallest ``apart`` values of every root, at most ``most`` each."""
    order = np.lexsort((apart, root))
    starts = np.flatnonzero(np.append(True, root[order][1:] != root[order][:-1])[: len(order)])
    return order[np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order)))) < most]


def propose(
    keys: np.ndarray, components: np.ndarray, sizes: np.ndarray, sketches: list[bytes], failed: list[list[int]], tries: int
) -> list[tuple[int, int]]:
    """Pairs of a group whose links could join its components: a spanning forest of all that the sketches allow.

    Every two components that may be linked get up to ``tries`` of their closest untested pairs.  Smaller components
    look for partners first, so the members of the largest one are never compared with each other.
    """
    bits, roots = _folded(sketches), np.unique(components, return_inverse=True)[1]
    members = np.split(np.argsort(roots, kind="stable"), np.cumsum(np.bincount(roots))[:-1])
    out = []
    for mine in sorted(members, key=len)[:-1]:
        outside = np.flatnonzero(roots != roots[mine[0]])
        if not len(outside):
            break
        found = []
        for i in mine:
            apart = np.bitwise_count(bits[outside] ^ bits[i]).sum(axis=1, dtype=np.int64)
            near = 9 * apart <= sizes[outside] + sizes[i]
            if failed[i]:
                near &= ~np.isin(keys[outside], failed[i])
            others, apart = outside[near], apart[near]
            best = _closest(roots[others], apart, tries)
            found.append(np.stack([np.full(len(best), i), others[best], apart[best]]))
        left, right, apart = np.concatenate(found, axis=1)
        best = _closest(roots[right], apart, tries)
        out.extend(zip(keys[left[best]].tolist(), keys[right[best]].tolist()))
        roots[np.isin(roots, roots[right[best]])] = roots[mine[0]]
    return out


def _blocked(members: DataFrame) -> DataFrame:
    """``members`` with a ``block``: large groups are compared in blocks that fit a task.

    All but the largest component of a group are dealt over rows of a grid and the whole group over its columns.  Every
    two members of different components meet in some block, and those of the largest component are not repeated for
    one another.
    """
    large = members.filter("cells > 1")
    parts = large.groupBy("group", "component").agg(F.count("*").alias("size"), F.first("cells").alias("cells"))
    grid = parts.groupBy("group").agg(
        F.max_by("component", F.struct("size", "component")).alias("main"),
        F.ceil(F.first("cells") * (F.sum("size") - F.max("size")) / F.sum("size")).cast("int").alias("rows"),
    ).filter("rows > 0")
    column, row = F.expr("pmod(xxhash64(set), cells)"), F.expr("pmod(xxhash64(set, 1), rows)")
    down = F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda r: r * F.col("cells") + column)
    across = F.transform(F.sequence(F.lit(0), F.col("cells") - 1), lambda c: row * F.col("cells") + c)
    blocks = F.when(F.col("component") == F.col("main"), down).otherwise(F.array_union(down, across))
    return members.filter("cells = 1").withColumn("block", F.lit(0).cast("long")).unionByName(
        large.join(grid, "group").withColumn("block", F.explode(blocks)).drop("main", "rows")
    )


def _proposals(blocked: DataFrame, tries: int) -> DataFrame:
    """Distinct candidate pairs of all groups; rows of a block arrive together, one block in memory at a time."""
    arrow = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: set[tuple[int, int]] = set()
        together: list[tuple] = []

        def close() -> None:
            if len(together) > 1:
                _, _, keys, components, sizes, sketches, failed = zip(*together)
                proposed = propose(
                    np.array(keys), np.array(components), np.array(sizes), list(sketches), list(failed), tries
                )
                found.update((min(p), max(p)) for p in proposed)
            together.clear()

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if together and together[0][:2] != row[:2]:
                    close()
                together.append(row)
        close()
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*found)], schema=arrow)

    rows = blocked.select("group", "block", "set", "component", "n", "sketch", "failed")
    together = rows.repartition("group", "block").sortWithinPartitions("group", "block", "set")
    return together.mapInArrow(run, "a long, b long").distinct()


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The pairs with ``linked``: whether their whole texts are similar enough."""
    wanted = write_snapshot(
        pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
        .join(sets.groupBy("set").agg(F.min("id").alias("id")), "set"), name="wanted-texts",
    )
    texts = docs.select(docs[id_column].alias("_id"), text_or_empty(docs, text_column).alias("text")).join(
        wanted, F.col("_id").eqNullSafe(F.col("id"))
    ).select("set", "text")

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows that share an id may differ in text.
        for batch in batches:
            yield batch.filter(pa.array([set_key(shingles(t.as_py())) == k.as_py() for k, t in zip(*batch.columns)], pa.bool_()))

    texts = write_snapshot(texts.mapInArrow(own, "set long, text string"), name="texts")
    side = lambda name: texts.select(F.col("set").alias(name), F.col("text").alias(f"text_{name}"))

    @F.pandas_udf("boolean")
    def similar(left, right):
        import pandas as pd

        out = []
        for x, y in zip(left, right):
            x, y = shingles(x), shingles(y)
            common = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * common >= 80 * (len(x) + len(y) - common))
        return pd.Series(out, dtype=bool)

    checked = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", similar("text_a", "text_b").alias("linked"))
    return write_snapshot(checked.groupBy("a", "b").agg(F.max("linked").alias("linked")), name="checked-pairs")


def connected(links: DataFrame, earlier: DataFrame) -> DataFrame:
    """(node, component): the smallest node that the (a, b) links lead to from each node.

    ``earlier`` holds the components that some of the links gave, so that only new links have a way to go.
    """
    both = write_snapshot(links.select("a", "b").union(links.select("b", "a")), name="links")
    least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).join(earlier, "node", "left")
    labels = write_snapshot(least.select("node", F.least("node", "least", "component").alias("component")), name="labels")
    while True:
        near = both.join(labels.select(F.col("node").alias("b"), "component"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("component").alias("near")
        )
        stepped = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("next"))
        onward = labels.select(F.col("node").alias("next"), F.col("component").alias("onward"))
        jumped = write_snapshot(
            stepped.join(onward, "next").select("node", F.col("component").alias("before"), F.least("next", "onward").alias("component")),
            name="labels",
        )
        labels = jumped.select("node", "component")
        if jumped.filter("before != component").isEmpty():
            return labels


def _with_cells(groups: DataFrame, states: DataFrame, block_bytes: int) -> DataFrame:
    """``groups`` with the number of blocks that each needs.  Sets of a group are of similar size, so one stands for all."""
    large = (
        groups.groupBy("group").agg(F.count("*").alias("size"), F.min("set").alias("set")).filter("size > 64")
        .join(states.select("set", "n"), "set")
        .select("group", F.ceil(F.col("size") * 2 * F.greatest("n", F.lit(4096)) / block_bytes).cast("int").alias("cells"))
        .filter("cells > 1")
    )
    return groups.join(large, "group", "left").fillna(1, ["cells"])


def link_similar(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Every row's number of shingles, and the smallest id that links of similar texts lead to.

    One row per input row.  Null and empty texts have no shingles and no links, so their component is their own id.
    Null ids never name a component unless it has no other.  Repeated rows share a component; other columns are
    ignored; an empty table gives no rows.  ``block_bytes`` bounds the sketches that a task compares at once.
    """
    sets = write_snapshot(_sets(docs, id_column, text_column), name="shingle-sets")
    groups = write_snapshot(_groups(_signed(docs, text_column)), name="groups")
    states = write_snapshot(
        sets.filter("n > 0").join(groups.select("set").distinct(), "set", "left_semi")
        .groupBy("set").agg(F.first("n").alias("n"), F.first("sketch").alias("sketch")), name="sketches",
    )
    groups = write_snapshot(_with_cells(groups, states, block_bytes), name="sized-groups")
    no_pairs = F.array().cast("array<long>")
    candidates = groups.join(states, "set").withColumns({
        "component": F.col("set"), "failed": no_pairs, "block": F.expr("pmod(xxhash64(set), cells)"),
    })
    components = states.select(F.col("set").alias("node"), F.col("set").alias("component")).limit(0)
    # The first round compares members of the same block only, which settles most of a large group of near copies.
    unsettled = write_snapshot(groups.filter("cells > 1").select("group").distinct(), name="unsettled")
    checked, tries = None, 1
    while True:
        pairs = write_snapshot(_proposals(candidates, tries), name="pairs")
        if pairs.isEmpty() and (checked is not None or unsettled.isEmpty()):
            break
        new = _verified(pairs, sets, docs, id_column, text_column)
        first_round, checked = checked is None, new if checked is None else checked.unionByName(new)
        if not new.filter("linked").isEmpty():
            components = connected(checked.filter("linked"), components)
        # A group whose proposals all held is settled.  Where one failed, members that it joined may still need a link.
        failed = checked.filter("not linked")
        in_group = lambda side: groups.select("group", F.col("set").alias(side))
        still_open = new.filter("not linked").join(in_group("a"), "a").join(in_group("b"), ["b", "group"]).select("group")
        if first_round:
            still_open = still_open.union(unsettled)
        both_ways = failed.select("a", "b").union(failed.select("b", "a")).toDF("set", "other")
        members = (
            groups.join(still_open.distinct(), "group", "left_semi")
            .join(components.withColumnRenamed("node", "set"), "set", "left")
            .withColumn("component", F.coalesce("component", "set"))
        )
        candidates = (
            _blocked(members).join(states, "set")
            .join(both_ways.groupBy("set").agg(F.collect_list("other").alias("failed")), "set", "left")
            .withColumn("failed", F.coalesce("failed", no_pairs))
        )
        tries *= MORE_TRIES
    named = sets.join(components.withColumnRenamed("node", "set"), "set", "left").select(
        "id", "n", F.coalesce("component", "set").alias("component")
    )
    first = named.filter("component is not null").groupBy("component").agg(F.min("id").alias("first"))
    return named.join(first, "component", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("first", "id").alias("component_id")
    )


def drop_similar(docs: DataFrame) -> DataFrame:
    """The rows without near copies: of each group of linked documents one row stays, whatever the ids."""
    return keep_rows(
        docs, lambda rows, place: link_similar(rows, place).select(place, (F.col(place) == F.col("component_id")).alias("kept"))
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return link_similar(read_documents(spark, tables_dir, "doc_id", "text"))
