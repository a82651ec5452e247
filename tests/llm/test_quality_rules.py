import re
from collections import Counter

from oplabel.llm.quality_rules import Rule, apply_rules

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_counts_equal_a_plain_count(make_documents, odd_rows):
    rows = odd_rows + [(20, "a#b $$ a#b $$ a#b | x\n | x"), (21, "p q r s p q r t q r s")]
    got = sorted((tuple(r[c] for c in ["doc_id", *COUNTS]) for r in apply_rules(make_documents(rows)).collect()), key=repr)
    assert got == sorted(((i, *by_hand(t)) for i, t in rows), key=repr)


def test_each_rule_decides(make_documents):
    prose = " ".join(f"the word{i} of part{i}" for i in range(30))
    docs = make_documents([
        (1, prose), (2, prose.replace(" of ", " ## ")), (3, prose.replace("the", "xy").replace("of", "zz")),
        (4, prose.upper()), (5, "the end of it"), (6, "the cat of a man " * 40),
    ])
    got = {r.doc_id: r for r in apply_rules(docs).collect()}
    assert [i for i, r in got.items() if r.kept] == [1]
    assert got[2].failed_rules == ["symbols_per_word"] and not got[2].base_failed
    assert "stop_word_share" in got[3].failed_rules and "shouted_word_share" in got[4].failed_rules
    assert got[5].base_failed and got[6].base_failed
    assert {r.doc_id for r in apply_rules(docs, rules=()).collect() if r.kept} == {1, 2, 3, 4}
    strict = apply_rules(docs, rules=(Rule("n_words", None, 60),))
    assert not any(r.kept for r in strict.collect())


def test_plan_has_no_python_and_an_empty_table_gives_no_rows(make_documents):
    out = apply_rules(make_documents([]))
    assert out.count() == 0
    assert "Python" not in out._jdf.queryExecution().toString() and "Arrow" not in out._jdf.queryExecution().toString()
