"""Every job with reference SQL returns the same rows as that SQL run in DuckDB."""

import pytest

from staymart.catalog import JOBS, SQL_OF
from staymart.plans import sql

from .compare import assert_same_rows, duck

CHECKED = sorted(n for n in JOBS if SQL_OF.get(n, n) in sql.names())


@pytest.mark.parametrize("name", CHECKED)
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, tables, name):
    source = request.getfixturevalue(tables)
    df = JOBS[name](spark, source)
    rows = [tuple(r) for r in df.collect()]
    cols, ref = duck(source, sql.load(SQL_OF.get(name, name)))
    assert_same_rows(rows, df.columns, cols, ref)
