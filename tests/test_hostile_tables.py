"""Compare the marts with reference SQL on fuzzed tables containing ties, nulls and conflicting records.

The Spark session uses a time zone far from UTC and has automatic broadcast joins disabled.
"""

from dataclasses import replace

import pytest
from riskloom.cli import QUERIES
from riskloom.queries.presets import DEFAULT_OPTIONS
from tests.made_up import FuzzTableGenerator
from tests.support import assert_same_rows, computed_ahead, write_tables

CHECKED_QUERIES = (
    "coverage_islands",
    "member_enrollment",
    "member_months_by_year",
    "eligible_conditions_monthly",
    "hcc_hierarchy",
    "risk_factors_monthly",
    "risk_scores_by_factor_type",
    "risk_scores_annual",
    "suspect_list_all",
    "egfr_results",
    "unscored_members",
    "diagnosis_attrition",
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("hostile"), **FuzzTableGenerator(seed=1).tables()
    )


@pytest.fixture(scope="module")
def unfriendly(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="module")
def results(request, unfriendly, folder):
    with computed_ahead(
        request, lambda name: QUERIES[name](unfriendly, folder)
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", CHECKED_QUERIES)
def test_query_matches_reference_sql(name, results, sql_engine, folder):
    expected = sql_engine(folder).result(name)
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected)
