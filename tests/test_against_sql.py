"""Every report with cross-check SQL agrees with DuckDB over the same tables."""

import pytest

from shoplens import run
from shoplens.duckdb_sql import REPORT_SQL
from shoplens.streaming import replay

from compare import diff, duck, rows_of_duck, rows_of_spark

# Reports whose function in ``shoplens.run`` has another name.
FUNCTION = {"dedup_batch": "dedup_batch_report"}
NAMES = sorted(REPORT_SQL)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_report_matches_sql(spark, request, scale, name):
    folder = request.getfixturevalue(scale)
    fn = getattr(run if hasattr(run, FUNCTION.get(name, name)) else replay, FUNCTION.get(name, name))
    got = rows_of_spark(fn(spark, folder))
    want = rows_of_duck(duck(folder), REPORT_SQL[name])
    problems = diff(got, want)
    assert not problems, f"{name} differs:\n" + "\n".join(problems)
