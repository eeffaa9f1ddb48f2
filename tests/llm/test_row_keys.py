"""Tests that distinct texts sharing an id get independent results. All texts are synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, sort_array

from tests.llm.samples import table
from trendscore.llm.decontamination import find_contamination
from trendscore.llm.simhash import drop_near_duplicates
from trendscore.llm.substrings import remove_repeated_passages


@pytest.fixture(scope="module")
def twins(spark) -> list[str]:
    """Return two texts with a 32-bit hash collision, which is expected among a few hundred thousand documents."""
    texts = spark.range(400_000).select(
        expr("concat_ws(' ', md5(string(id)), id, -id) AS text")
    )
    texts_by_hash = texts.groupBy(F.hash("text")).agg(
        sort_array(collect_list("text")).alias("texts")
    )
    return texts_by_hash.filter("size(texts) = 2").agg(F.min("texts")).first()[0]


def test_hash_collision_does_not_remove_passage_from_unrelated_text(spark, twins):
    docs = table(spark, [(None, twins[0]), (None, twins[1]), (1, twins[0])])
    deduped_docs = remove_repeated_passages(docs, window=3, period=2)
    assert {(row.text, row.n_removed) for row in deduped_docs.collect()} == {
        (twins[0], 3),
        (twins[1], 0),
    }


def test_hash_collision_does_not_flag_clean_text_as_contaminated(spark, twins):
    benchmark = table(spark, [(1, twins[0])], "item_id long, text string")
    flagged_docs = find_contamination(
        table(spark, [(7, text) for text in twins]), benchmark
    )
    assert {row.text: row.contaminated for row in flagged_docs.collect()} == {
        twins[0]: True,
        twins[1]: False,
    }


def test_hash_collision_does_not_deduplicate_unrelated_texts(spark, twins):
    deduped_docs = drop_near_duplicates(table(spark, [(None, text) for text in twins]))
    assert sorted(row.text for row in deduped_docs.collect()) == twins
