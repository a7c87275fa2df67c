"""Every job with a SQL statement of its result matches it on the regular and the odd tables."""

from __future__ import annotations

import pytest

from dimflow.plans import jobs
from dimflow.plans.expected_sql import EXPECTED_SQL

from helpers import assert_same, duck

NAMES = sorted(EXPECTED_SQL)


@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sql_sf001(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), duck(sf001), EXPECTED_SQL[name], name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sql_odd(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), duck(odd), EXPECTED_SQL[name], name)
