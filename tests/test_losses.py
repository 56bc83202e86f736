"""Tests that the shared Spark session remains usable after simulated shuffle file loss."""

from tests.losses import losing_shuffles


def test_fetches_large_result_after_shuffle_loss(spark):
    counts_df = (
        spark.range(100, numPartitions=3)
        .selectExpr("id % 5 AS key")
        .groupBy("key")
        .count()
    )
    with losing_shuffles(spark):
        # Later counts reuse the first count's shuffle output, so some will hit a fetch failure.
        counts_rdd = counts_df.rdd
        assert [counts_rdd.count() for _ in range(5)] == [5] * 5
    # Task results larger than 1 MB are fetched through the block manager.
    assert spark.range(500_000, numPartitions=1).toArrow().num_rows == 500_000
