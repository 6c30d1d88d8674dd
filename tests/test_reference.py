"""Every job with reference SQL gives the same rows as the SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest

from eventlake import runs
from eventlake.plans.reference_sql import BY_JOB
from tests.oracle import diff, duck, spark_rows, sql_rows

# Jobs whose runs live with the library (the streaming ones need delivered files).
JOBS = sorted(name for name in BY_JOB if hasattr(runs, f"{name}_run"))


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql_on_small_tables(spark, tables, name):
    got = spark_rows(getattr(runs, f"{name}_run")(spark, tables))
    want = sql_rows(duck(tables), BY_JOB[name])
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql_on_odd_tables(spark, odd_tables, name):
    got = spark_rows(getattr(runs, f"{name}_run")(spark, odd_tables))
    want = sql_rows(duck(odd_tables), BY_JOB[name])
    assert got == want, diff(got, want)
