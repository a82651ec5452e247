import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, names string, _text string"


def documents(spark, rows):
    """A documents table of (doc_id, text) rows, with nulls and clashing names in its other columns."""
    return spark.createDataFrame([(i, t, None, "src", None, "x", "y") for i, t in rows], SCHEMA)


@pytest.fixture(scope="session")
def make_documents(spark):
    return lambda rows: documents(spark, rows)


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up texts: null, empty, blank, repeated, tied, very long and multi-byte ones."""
    long = " ".join(f"word{i % 977}" for i in range(30_000))
    prose = "The river of the old town is wide and it was cold in the morning for a walk to the mill. "
    return [
        (1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "one"), (6, "one\t\n"), (7, "a b c a b c a b c"),
        (8, long), (9, long + " end"), (10, long), (11, prose * 4), (12, "é中🙂 é中🙂 x y\x1cz"),
        (13, "x" * 200_000), (None, "one"), (None, None), (14, "A line\nA line\n\nother"), (15, prose * 4), (15, prose * 4),
    ]
