"""Every job with expected SQL returns the same rows as that SQL run by DuckDB.

The SQL is written independently of the Spark code, straight from what each query returns.
"""

import pytest

from orderlens import jobs
from orderlens.sql_files import all_expected_sql
from tests.compare import assert_same

CASES = sorted(all_expected_sql().items())
ORDERED = {
    "monthly_revenue",
    "quarterly_growth",
    "review_by_delivery_speed",
    "review_score_distribution",
    "label_distribution",
    "quarter_trend",
    "confusion_matrix",
}


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_expected_sql(spark, sf001, name, sql):
    job = getattr(jobs, name)
    assert_same(job(spark, sf001), sql, sf001, ordered=name in ORDERED)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_expected_sql_on_odd_tables(spark, odd_dir, name, sql):
    """The small copy with NULLs, repeated rows and repeated keys."""
    assert_same(getattr(jobs, name)(spark, odd_dir), sql, odd_dir, ordered=name in ORDERED)
