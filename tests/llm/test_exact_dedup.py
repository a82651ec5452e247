import hashlib
import re
from collections import defaultdict

import pytest

from oplabel.llm.exact_dedup import find_copies


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.mark.parametrize("block_chars", [7, 8192])
def test_groups_equal_those_of_whole_text_comparison(make_documents, odd_rows, block_chars):
    rows = [(i, t if t is None or len(t) < 5000 or block_chars > 100 else t[:300] + t[-40:]) for i, t in odd_rows]
    rows += [(30, "abcdefg" * 3), (31, "abcdefg" * 4), (32, "abcdefg" * 3), (33, "abcdefgabcdefh")]
    got = find_copies(make_documents(rows), block_chars=block_chars).collect()
    groups = defaultdict(list)
    for i, t in rows:
        groups[normal(t)].append(i)
    expected = []
    for text, ids in groups.items():
        first = min((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [(i, first, len(ids), digest) for i in ids]
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=repr) == sorted(expected, key=repr)
    kept = [(r.text_sha256, r.doc_id) for r in got if r.kept]
    assert len(kept) == len(groups) == len({digest for digest, _ in kept})
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_empty_table(make_documents):
    assert find_copies(make_documents([])).collect() == []
