"""A Merkle manifest of a data set: one root digest that vouches for every row, and a short proof for each.

Rows are leaves.  The leaves of a group (a language, say) are ordered, every eight neighbours form a run, and the
digest of a run is a node of the next level, until one node is left.  These group roots are ordered and hashed the
same way to the root of the whole set.  To check a row, hash it again and fold its siblings in, level by level.

A level is one window over its nodes: columns at fixed offsets before and after a node, masked by the node's slot and
the length of its run, hold the siblings, and the first node of each run hashes the parent.  Windows hold whole runs of
a bounded number of nodes, so a large group is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oplabel.llm.texts import read_documents
from oplabel.sources.storage import write_snapshot

FAN_OUT = 8
#: Nodes that one window takes in; a multiple of the fan-out.
NODES_TOGETHER = FAN_OUT**4
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
STEPS = "array<struct<left:string,right:string>>"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def digest(*parts: Column) -> Column:
    """SHA-256 of the concatenated parts, as lower-case hexadecimal text."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(values: Sequence[Column]) -> Column:
    """The digest of a row.  Each value is preceded by its length in bytes and null is a dash, so no two rows read alike."""
    texts = [value.cast("string") for value in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _placed(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with their ``tree`` (a number per group, in group order), ``place`` in it from 0, and its size ``n``.

    Rows are dealt to tasks by ranges and numbered there.  How many rows of its group lie in earlier ranges tells
    where a range starts, so no task sees a whole group.
    """
    by = [group, *order]
    ranged = rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("at", F.monotonically_increasing_id())
    ranged = write_snapshot(ranged.withColumn("part", F.shiftright("at", 33)), name="ordered")
    whole = Window.partitionBy("group")
    earlier = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranged.groupBy(F.col("part").alias("range"), F.col(group).alias("group"))
        .agg(F.count("*").alias("here"), F.min("at").alias("first"))
        .select(
            "range", "group", (F.coalesce(F.sum("here").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
            F.min("first").over(whole).alias("tree"), F.sum("here").over(whole).alias("n"),
        )
    )
    same = (F.col("part") == F.col("range")) & F.col(group).eqNullSafe(F.col("group"))
    return ranged.join(starts, same).withColumn("place", F.col("at") + F.col("shift")).drop(
        "at", "part", "range", "group", "shift"
    )


def _level(nodes: DataFrame) -> DataFrame:
    """The nodes with the digests ``left`` and ``right`` of them in their runs, and the first of each run with its ``parent``.

    The only node of a tree is its own parent.
    """
    window = Window.partitionBy("tree", F.floor(F.col("place") / NODES_TOGETHER)).orderBy("place")
    slot = F.col("place") % FAN_OUT
    run = F.least(F.lit(FAN_OUT), F.col("n") - F.col("place") + slot)
    offsets = range(1, FAN_OUT)
    left = [F.when(slot >= k, F.lag("digest", k).over(window)).otherwise("") for k in reversed(offsets)]
    right = [F.when(slot + k < run, F.lead("digest", k).over(window)).otherwise("") for k in offsets]
    parent = F.when(F.col("n") == 1, F.col("digest")).when(slot == 0, digest(F.col("digest"), F.col("right")))
    sided = nodes.withColumns({"left": F.concat(*left), "right": F.concat(*right)})
    return write_snapshot(sided.withColumn("parent", parent), name="level")


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels of the trees over ``nodes``, from the lowest up, and each tree's root as its ``parent``."""
    levels, widest = [], nodes.agg(F.max("n")).first()[0] or 1
    while not levels or widest > 1:
        levels.append(_level(nodes))
        widest = -(-widest // FAN_OUT)
        nodes = levels[-1].filter("parent is not null").select(
            "tree", F.floor(F.col("place") / FAN_OUT).alias("place"), F.ceil(F.col("n") / FAN_OUT).alias("n"),
            F.col("parent").alias("digest"),
        )
    return levels, nodes


def _descend(levels: list[DataFrame], above: DataFrame, carried: Sequence[str]) -> DataFrame:
    """The lowest level's ``carried`` columns with the ``steps`` from each node to the root, and what ``above`` brings.

    ``above`` holds (tree, place, steps) of the nodes over the top level, and more columns that all nodes below inherit.
    """
    inherited = [c for c in above.columns if c not in ("tree", "place", "steps")]
    own = F.when(F.col("n") > 1, F.array(F.struct("left", "right"))).otherwise(F.array().cast(STEPS))
    for level in reversed(levels):
        parents = above.withColumnsRenamed({"tree": "parent_tree", "place": "parent_place", "steps": "onward"})
        inside = (F.col("tree") == F.col("parent_tree")) & (F.floor(F.col("place") / FAN_OUT) == F.col("parent_place"))
        columns = carried if level is levels[0] else ["tree", "place"]
        above = level.join(parents, inside).select(*columns, F.concat(own, "onward").alias("steps"), *inherited)
    return above


def manifest(leaves: DataFrame, group: str = "lang", order: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """Every leaf with its group's ``subroot``, the ``root`` and the ``steps`` (digests left and right) that lead there.

    Groups come in ascending order, null first, and leaves by ``order`` and then by digest, so rows that repeat an id
    have a place each.  Other columns are carried along.  An empty table gives no rows.
    """
    rows = leaves.select(
        F.col(group).alias("in_group"), F.col(order).alias("in_order"), F.col(leaf).alias("digest"),
        F.struct(*[F.col(f"`{c}`") for c in leaves.columns]).alias("row"),
    )
    levels, subroots = _climb(_placed(write_snapshot(rows, name="leaves"), "in_group", ["in_order", "digest"]))
    groups = subroots.select(F.lit(0).alias("all"), F.col("tree").alias("group_tree"), "digest")
    top_levels, root = _climb(_placed(groups, "all", ["group_tree"]))
    root = root.select("tree", "place", F.array().cast(STEPS).alias("steps"), F.col("digest").alias("root"))
    subroot = F.col("digest").alias("subroot")
    above = _descend(top_levels, root, [F.col("group_tree").alias("tree"), F.lit(0).alias("place"), subroot])
    return _descend(levels, above, ["row"]).select("row.*", "subroot", "root", "steps")


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf leads to: its siblings are folded in step by step."""
    return F.aggregate(steps, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def proof_digest(steps: Column) -> Column:
    """One digest over all siblings on the way to the root."""
    return digest(F.array_join(F.transform(steps, lambda step: F.concat(step["left"], step["right"])), ""))


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of all documents, checked against a copy in which a third of the texts lost their capitals."""
    docs = read_documents(spark, tables_dir, *FIELDS)
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    copy = [F.translate("text", UPPER, LOWER) if c == "text" else F.col(c) for c in FIELDS]
    leaves = docs.select(
        "doc_id", "lang", row_digest([F.col(c) for c in FIELDS]).alias("leaf"),
        F.when(altered, row_digest(copy)).alias("altered_leaf"),
    )
    folded = fold(F.coalesce("altered_leaf", "leaf"), F.col("steps"))
    return manifest(leaves).select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("steps")).alias("proof_sha256"), folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
