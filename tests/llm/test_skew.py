import pytest
from pyspark.sql.functions import explode, lit, sequence

from chunkwell.llm import skew
from chunkwell.llm.skew import find_salting_threshold, skew_join
from tests.support import get_executed_plan

COUNTS = [5000, 1100, 600, 300, 290, 280, 128, 1]


@pytest.fixture
def parents(spark):
    return spark.createDataFrame(list(enumerate(COUNTS)), "key long, copies long")


@pytest.mark.parametrize(
    "most, count", [(1, 1100), (3, 300), (5, 300), (6, 128), (99, 128)]
)
def test_salted_key_count_stays_within_broadcast_limit(
    parents, monkeypatch, most, count
):
    monkeypatch.setattr(skew, "MAX_SALTED_KEYS", most)
    assert find_salting_threshold(parents, "copies") == count
    assert sum(row_count > count for row_count in COUNTS) <= most


def test_skew_join_preserves_rows_without_global_top_k(
    parents, monkeypatch, no_broadcast
):
    monkeypatch.setattr(skew, "MAX_SALTED_KEYS", 3)
    skewed_df = parents.select("key", explode(sequence(lit(1), "copies")).alias("id"))
    joined_df = skew_join(skewed_df, parents, "key", "copies", "id")
    assert "TakeOrdered" not in get_executed_plan(joined_df)
    expected = [
        (key, n + 1, row_count)
        for key, row_count in enumerate(COUNTS)
        for n in range(row_count)
    ]
    assert sorted(joined_df.collect()) == expected
