"""Tests that compare each named query with its SQL equivalent, if any, on the sample tables."""

import pytest

from hourmill.named_queries import named_queries
from tests.support import data_dir

# Schema inference, approximate, heuristic and ML queries are tested separately against known results and holdout data.
QUERIES_WITHOUT_SQL = {
    "payload_schema_by_type",
    "approx_distinct_actives",
    "approx_activity_quantiles",
    "repo_communities",
    "coordinated_star_detection",
    *named_queries("models"),
}


@pytest.fixture(scope="module")
def snapshot_folder():
    return data_dir("sf0.01")


@pytest.mark.parametrize(
    "name", [name for name in named_queries() if name not in QUERIES_WITHOUT_SQL]
)
def test_query_matches_reference_sql(sql_checks, name):
    sql_checks[name].result()
