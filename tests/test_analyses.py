"""Check every exact analysis against its reference SQL on typical and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tamiz.queries.index import analyses
from tests.comparing import assert_matches_sql

EXACT_ANALYSES = {
    name: analysis for name, analysis in analyses().items() if analysis.sql
}
ANALYSES_WITH_LOOKUPS = [
    "application_orphans",
    "backup_table_diff",
    "candidate_keys",
    "clean_rows",
    "corrupt_text_repair",
    "foreign_key_orphans",
    "invalid_date_report",
    "log_retry_list",
    "mandatory_column_violations",
    "narrowest_column_types",
    "relational_export",
    "schema_dirty_rows",
    "similar_table_layouts",
    "top_values_per_column",
]


def check(spark, name, folder):
    assert_matches_sql(
        EXACT_ANALYSES[name].run(spark, folder), EXACT_ANALYSES[name].sql, folder
    )


@pytest.fixture(scope="class")
def checks(spark, request):
    """Yield futures for the class's selected cases, run concurrently because Spark is mostly idle on small inputs."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.cls is request.cls
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(
                check, spark, case["name"], request.getfixturevalue(case["data"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


class TestAgainstSql:
    @pytest.mark.parametrize("data", ["small", "awkward"])
    @pytest.mark.parametrize("name", EXACT_ANALYSES)
    def test_result_matches(self, checks, name, data):
        checks[name, data].result()


@pytest.mark.parametrize("name", ANALYSES_WITH_LOOKUPS)
def test_result_matches_with_broadcast_disabled(
    spark, name, awkward, without_broadcast
):
    check(spark, name, awkward)
