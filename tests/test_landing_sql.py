"""Jobs over the landing log and raw rows equal their reference SQL."""

import os

import oracle
import pytest

from spells.plans import daily, daily_sql, landing, landing_sql

CASES = [
    (landing.landing_status, landing_sql.LANDING_STATUS),
    (landing.restart_pending_months, landing_sql.RESTART_PENDING_MONTHS),
    (landing.month_range_filter, landing_sql.MONTH_RANGE_FILTER),
    (daily.parse_multi_format_date, daily_sql.PARSE_MULTI_FORMAT_DATE),
    (daily.safe_numeric_cast, daily_sql.SAFE_NUMERIC_CAST),
    (daily.drop_undated, daily_sql.DROP_UNDATED),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[sql_name for sql_name in
                         ("landing_status", "restart_pending_months", "month_range_filter",
                          "parse_multi_format_date", "safe_numeric_cast", "drop_undated")])
def test_job_matches_sql(spark, data_root, sf, job, sql):
    path = os.path.join(data_root, sf)
    oracle.assert_same_rows(job(spark, path), oracle.duck(path), sql)
