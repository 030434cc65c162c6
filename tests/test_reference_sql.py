"""Each job with reference SQL returns exactly the rows DuckDB computes from the SQL.

Runs on the smallest table set and on the ``odd`` set (nulls, repeated rows and
repeated keys) when present.
"""

from __future__ import annotations

import os

import pytest

from support import duck_rows, rows_of
from loyalflow.plans import jobs, jobs_sql

PAIRS = sorted(
    (name[: -len("_SQL")].lower(), getattr(jobs_sql, name))
    for name in dir(jobs_sql)
    if name.endswith("_SQL") and hasattr(jobs, name[: -len("_SQL")].lower())
)


def _roots(data_dir: str) -> list[str]:
    roots = [os.path.join(data_dir, "sf0.001")]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        roots.append(odd)
    return roots


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_reference_sql(spark, data_dir, name, sql):
    for root in _roots(data_dir):
        df = getattr(jobs, name)(spark, root)
        cols, expected = duck_rows(root, sql)
        assert df.columns == cols
        got = rows_of(df)
        assert got == expected, (root, list((got - expected).elements())[:3], list((expected - got).elements())[:3])
