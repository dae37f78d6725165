"""Test that per-row repeat counts are applied to the full input rows."""

from pyspark.sql.functions import col

from shelfline.llm.rows import repeat_rows, row_key
from shelfline.storage.scratch import stash
from tests.llm.corpora import NO_BROADCAST_SETTINGS, make_documents_df
from tests.support import settings, values


def test_repeat_rows_shuffles_each_join_side_once(spark, capsys):
    docs_df = stash(make_documents_df(spark, [(0, "never"), (1, "once"), (2, "twice")]))
    repeats_df = stash(
        docs_df.select(row_key("text").alias("row_key"), col("doc_id").alias("repeats"))
    )
    with settings(spark, NO_BROADCAST_SETTINGS):
        result_df = repeat_rows(docs_df, row_key("text"), repeats_df)
        result_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 2
    assert values(result_df, "text") == ["once", "twice", "twice"]
