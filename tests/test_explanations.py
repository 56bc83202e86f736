"""Tests for partitioning when explaining many recommendation lists."""

from basketweave.operators import explanations
from basketweave.plans.shop import RetailDataset
from tests.compare import assert_rows_equal, collect_sorted_rows


def test_partition_count_scales_with_recommendation_count(spark, odd_shop, monkeypatch):
    recommender = RetailDataset(spark, odd_shop).recommender()
    recommendations_df = recommender.recommend()
    expected = collect_sorted_rows(
        explanations.explain_lists(recommender, recommendations_df)
    )
    monkeypatch.setattr(explanations, "LIST_ROWS_PER_TASK", len(expected) // 7 + 1)
    explanations_df = explanations.explain_lists(recommender, recommendations_df)
    assert_rows_equal(explanations_df, expected)
    # Recommendations are joined to purchase history twice: for attribution and for novelty.
    plan = explanations_df._jdf.queryExecution().sparkPlan().toString()
    assert plan.count(", 7), REPARTITION_BY_NUM") == 4
