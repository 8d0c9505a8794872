"""Jobs with an exact SQL statement of their result, compared with DuckDB."""

import pytest

from quarry.plans import (
                           workforce)
from quarry.plans.sql import load
from tests.oracle import assert_same


def test_worker_username_matches_sql(spark, sf001):
    assert_same(workforce.worker_username_job(spark, sf001), sf001, load("worker_username"))


def test_worker_username_fails_on_two_usernames(spark, odd):
    with pytest.raises(Exception, match="more than one directory username"):
        workforce.worker_username_job(spark, odd).collect()
