"""Test that corpus operators return the same rows after repeated loss of shuffle output."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from shelfline.llm import queries
from shelfline.llm.chat import turns_to_events, audit_chats, format_chats
from tests.support import to_multiset, settings
from tests.test_lost_executors import MANY_TASKS_SETTINGS


def chat_digests(spark, data_dir):
    return audit_chats(
        format_chats(
            turns_to_events(queries.read_corpus_table(spark, data_dir, "conversations"))
        )
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.source_mix,
        queries.simhash_near_duplicates,
        queries.language_model_scores,
        chat_digests,
    ],
)
def test_query_recovers_from_lost_shuffle_output(spark, tiny_dir, query):
    jvm_context = spark.sparkContext._jsc.sc()
    with settings(spark, MANY_TASKS_SETTINGS), ThreadPoolExecutor(1) as pool:
        future = pool.submit(lambda: query(spark, tiny_dir).collect())
        for _ in range(12):
            wait([future], timeout=0.4)
            jvm_context.env().mapOutputTracker().removeOutputsOnExecutor(
                jvm_context.env().executorId()
            )

    assert to_multiset(future.result()) == to_multiset(query(spark, tiny_dir).collect())
