"""Tests that the Bloom filter has no false negatives, even when saturated."""

import pytest
from pyspark.sql.functions import col, lit, nullif

from shelfline.llm.bloom import FILTER_CELLS, flag_candidates


@pytest.mark.parametrize(
    ("cells", "most_flagged"), [(FILTER_CELLS, 1010), (256, 1200), (1, 10_000)]
)
def test_no_false_negatives_and_bounded_false_positives(spark, cells, most_flagged):
    df = spark.range(10_000).withColumn("key", nullif(col("id"), lit(0)))
    flagged = flag_candidates(
        df, df.filter("id % 10 = 0").select("key"), "flag", cells
    ).collect()
    assert len(flagged) == 10_000
    assert all(row.flag for row in flagged if row.id % 10 == 0)
    assert sum(row.flag for row in flagged) <= most_flagged


def test_empty_filter_flags_no_rows(spark):
    assert [
        row.flag
        for row in flag_candidates(spark.range(3), spark.range(0), "flag").collect()
    ] == [False] * 3
