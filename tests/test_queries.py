"""Tests of each named query against its reference SQL, where one exists."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from coursewatch.plans import attendance, outcomes, streams
from coursewatch.plans.catalogue import discover_queries
from tests.support import (
    MULTI_PARTITION_CONF,
    NO_BROADCAST_CONF,
    assert_matches_sql,
    get_physical_plan,
    settings,
)

QUERIES = discover_queries()
SQL_BY_QUERY = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
} | {
    "stream_absence_alerts": streams.ABSENCE_ALERTS_SQL,
    "stream_daily_active_users": attendance.DAILY_ACTIVE_USERS_SQL,
    "stream_early_features": streams.PUBLISHED_FEATURES_SQL,
    "stream_log_files_load": streams.LOG_FILES_LOAD_SQL,
    "stream_user_summary": outcomes.USER_SUMMARY_SQL,
}


@pytest.fixture(scope="module", params=["course_dir", "odd_dir", "empty_dir"])
def comparisons(spark, request):
    """Compare the selected queries with their SQL on one dataset and return futures by query name.

    Comparisons run concurrently because each spends most of its time waiting. The edge-case
    dataset is configured to use the physical plans intended for large data.
    """
    data_dir = request.getfixturevalue(request.param)
    spark_conf = (
        NO_BROADCAST_CONF | MULTI_PARTITION_CONF if request.param == "odd_dir" else {}
    )

    def check_query(name: str) -> None:
        session = spark.newSession()
        with settings(session, spark_conf):
            result_df = QUERIES[name](session, data_dir)
            plan = get_physical_plan(result_df)
            assert (
                "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
            )
            assert_matches_sql(result_df, SQL_BY_QUERY[name], data_dir)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    ]
    query_names = [
        case["name"] for case in cases if case["comparisons"] == request.param
    ]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check_query, name) for name in query_names}


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
