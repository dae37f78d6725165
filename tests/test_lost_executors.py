"""Order-dependent results remain correct when shuffle output is repeatedly lost."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from shelfline.queries import get_all_queries
from shelfline.queries.sql import build_duckdb_sql
from tests.support import to_multiset, run_sql, settings

MANY_TASKS_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize("name", ["catalog_to_feed", "csv_to_feed_files"])
def test_query_recovers_from_repeated_shuffle_output_loss(spark, small_dir, name):
    jvm_context = spark.sparkContext._jsc.sc()
    with settings(spark, MANY_TASKS_SETTINGS), ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            lambda: get_all_queries()[name](spark, small_dir).collect()
        )
        for _ in range(25):
            wait([future], timeout=0.4)
            jvm_context.env().mapOutputTracker().removeOutputsOnExecutor(
                jvm_context.env().executorId()
            )

    assert to_multiset(future.result()) == to_multiset(
        run_sql(small_dir, build_duckdb_sql(name))[1]
    )
