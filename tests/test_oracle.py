"""Every job with reference SQL equals it, on the generated tables and on the
copy with nulls, repeated rows and repeated keys."""

import os

import oracle
import pytest

from spells.plans import daily, daily_sql

CASES = [n for n in dir(daily_sql) if n.isupper() and not n.startswith("_") and n != "CLEAN_READINGS"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, oracle.duck(path)


@pytest.mark.parametrize("name", CASES)
def test_job_matches_sql(spark, tables, name):
    path, con = tables
    job = getattr(daily, name.lower())
    oracle.assert_same_rows(job(spark, path), con, getattr(daily_sql, name))


def test_clean_readings_match_sql(spark, tables):
    path, con = tables
    oracle.assert_same_rows(daily.clean_readings(spark, path), con, daily_sql.CLEAN_READINGS)
