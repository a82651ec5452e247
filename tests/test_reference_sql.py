"""Each job with reference SQL returns exactly what the SQL returns in DuckDB."""

import os

import pytest

from oplabel.plans import jobs
from oplabel.plans.reference_sql import reference_sql
from tests.compare import diff, duckdb_connection, duckdb_rows, spark_rows

NAMES = sorted(reference_sql())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_dir, folder, name):
    tables = os.path.join(data_dir, folder)
    s_cols, s_rows = spark_rows(getattr(jobs, name)(spark, tables))
    d_cols, d_rows = duckdb_rows(duckdb_connection(tables), reference_sql()[name])
    assert s_cols == d_cols
    assert s_rows == d_rows, diff(s_rows, d_rows)
