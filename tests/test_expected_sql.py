"""Every job that expected-result SQL can state exactly must return the same rows as DuckDB running
that SQL over the same tables: on the smallest scale and on the table copy with nulls,
repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from starmart import jobs
from starmart.expected_sql import expected_sql
from tests.compare import diff, duck

SQL = expected_sql()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_expected_sql(spark, name, folder):
    from tests.conftest import data_root

    source = f"{data_root()}/{folder}"
    df = getattr(jobs, name)(spark, source)
    rows = df.collect()
    cur = duck(source).execute(SQL[name])
    expected = cur.fetchall()
    assert [d[0] for d in cur.description] == df.columns
    problem = diff(rows, expected)
    assert not problem, problem
