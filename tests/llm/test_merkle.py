import hashlib
import os
import zlib
from collections import defaultdict

import pytest

from oplabel.llm import merkle
from tests.llm.conftest import SCHEMA


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, lower=False):
    values = [row[c] for c in merkle.FIELDS]
    if lower and values[-1] is not None:
        values[-1] = "".join(c.lower() if c.isascii() else c for c in values[-1])
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(digests):
    """The root, and for each leaf its siblings on the way up as (left, right) texts."""
    steps, owners = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        parents, above = [], []
        for start in range(0, len(digests), 8):
            run = digests[start : start + 8]
            for slot in range(len(run)):
                for i in owners[start + slot]:
                    steps[i].append(("".join(run[:slot]), "".join(run[slot + 1 :])))
            parents.append(sha(*run))
            above.append(sum(owners[start : start + 8], []))
        digests, owners = parents, above
    return digests[0], steps


def expected_proofs(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row["lang"]].append((row["doc_id"] is not None, row["doc_id"] or 0, leaf(row), leaf(row, lower=True)))
    names = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {name: tree([x[2] for x in sorted(groups[name])]) for name in names}
    root, top_steps = tree([trees[name][0] for name in names])
    out = []
    for name, onward in zip(names, top_steps):
        for (has_id, doc_id, own, lowered), steps in zip(sorted(groups[name]), trees[name][1]):
            folded = lowered if has_id and zlib.crc32(str(doc_id).encode()) % 3 == 0 else own
            for left, right in steps + onward:
                folded = sha(left, folded, right)
            proof = sha(*[left + right for left, right in steps + onward])
            out.append((doc_id if has_id else None, own, trees[name][0], root, proof, folded, folded == root))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_proofs_equal_those_of_a_tree_built_in_memory(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    rows = [r.asDict() for r in spark.read.parquet(f"{tables}/documents.parquet").collect()]
    got = [tuple(r) for r in merkle.document_proofs(spark, tables).collect()]
    assert sorted(got, key=repr) == sorted(expected_proofs(rows), key=repr)


@pytest.mark.parametrize("sizes", [[], [1], [1, 1], [9, 1, 65, 8], [1] * 70], ids=str)
def test_trees_of_any_size_across_windows(spark, tmp_path, monkeypatch, sizes):
    monkeypatch.setattr(merkle, "NODES_TOGETHER", 16)
    rows = [(i * 100 + k, f"A text {k}" if k % 5 else None, f"l{i:02}" if i else None, None, k, "x", "y") for i, n in enumerate(sizes) for k in range(n)]
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = [tuple(r) for r in merkle.document_proofs(spark, str(tmp_path)).collect()]
    assert sorted(got, key=repr) == sorted(expected_proofs([r.asDict() for r in docs.collect()]) if rows else [], key=repr)
