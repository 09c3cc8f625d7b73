"""Test that jobs with a reference SQL query return the same rows as DuckDB."""

import pytest

from tests.support import assert_matches_sql
from wellatlas.catalog import all_jobs
from wellatlas.sql_text import load_sql, load_statements

JOBS = all_jobs()
JOBS_WITH_SQL = sorted(JOBS.keys() & load_statements().keys())

# Jobs whose query plan depends on the input size.
SIZE_DEPENDENT = [
    "condition_associations",
    "condition_transitions",
    "country_code_repairs",
    "describe_numeric_columns",
    "enriched_survey",
    "indicator_outliers",
    "stream_enrich_survey",
    "survey_staffing_as_of",
    "upsert_indicators",
    "wellness_rank_in_industry",
]


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize("name", SIZE_DEPENDENT)
def test_large_input_plan_matches_sql(spark, odd_dir, name):
    assert_matches_sql(JOBS[name](spark, odd_dir), load_sql(name), odd_dir)
