"""Offer acceptance prediction using logistic regression."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exp,
    expr,
    greatest,
    isnull,
    least,
    lit,
    struct,
    zeroifnull,
)

from basketweave.operators.catalog import SHELF, Catalog
from basketweave.operators.joins import skew_safe_join
from basketweave.operators.purchases import explode_purchases
from basketweave.runtime.parallel import run_concurrently
from basketweave.runtime.staging import Measured, checkpointed, materialize

# Smoothing strength: past this many responses, a group's own rate outweighs the global rate.
PRIOR_RESPONSES = 20
# Clip log odds to this bound so probabilities never reach 0 or 1.
MAX_LOG_ODDS = 14

FEATURES = [
    "discount",
    "no_discount",
    "class_lift",
    "subclass_lift",
    "eagerness",
    "channel_pull",
]


def _count_customer_purchases(offers: DataFrame, purchases: DataFrame) -> Measured:
    """Count shelf, class and total purchases for each customer and shelf with an offer."""
    keys = ["customer_id", *SHELF]
    counts = (
        purchases.selectExpr(*keys, "false AS is_offer")
        .union(offers.selectExpr(*keys, "true"))
        .groupBy(keys)
        .agg(
            expr("count_if(NOT is_offer) AS own_subclass"),
            expr("any(is_offer) AS offered"),
        )
    )
    totals = {
        "own_class": F.sum("own_subclass").over(
            Window.partitionBy("customer_id", "class")
        ),
        "own_total": F.sum("own_subclass").over(Window.partitionBy("customer_id")),
    }
    return materialize(
        counts.repartition("customer_id").withColumns(totals).where("offered")
    )


def _compute_baseline_shares(purchases: DataFrame) -> Measured:
    """Compute the share of all purchases for each shelf and its class."""
    counts = materialize(purchases.groupBy(SHELF).count(), purchases=F.sum("count"))
    share = col("count") / (counts.totals["purchases"] or 1)
    class_share = F.sum(share).over(Window.partitionBy("class"))
    shares = {"usual_subclass": share, "usual_class": class_share}
    return materialize(counts.compact.withColumns(shares).drop("count"))


def _aggregate_responses(offers: DataFrame, key: str) -> Measured:
    stats = struct(count("label").alias("answers"), F.sum("label").alias("acceptances"))
    return materialize(offers.groupBy(key).agg(stats.alias(f"{key}_record")))


def _excess_acceptance(key: str, base_rate: float) -> Column:
    """Return the smoothed leave-one-out acceptance rate for `key`, minus `base_rate`.

    Each offer's own label is excluded to prevent target leakage.
    """
    stats = col(f"{key}_record")
    response_count = stats["answers"] - col("label").isNotNull().cast("int")
    excess = stats["acceptances"] - zeroifnull("label") - response_count * base_rate
    return excess / (response_count + PRIOR_RESPONSES)


def _add_features(
    offers: DataFrame, purchases: DataFrame, base_rate: float
) -> DataFrame:
    tables = run_concurrently(
        offers.sparkSession,
        lambda: _count_customer_purchases(offers, purchases),
        lambda: _compute_baseline_shares(purchases),
        lambda: _aggregate_responses(offers, "customer_id"),
        lambda: _aggregate_responses(offers, "channel"),
    )
    enriched = offers
    for table, keys in zip(
        tables, (["customer_id", *SHELF], SHELF, ["customer_id"], ["channel"])
    ):
        enriched = skew_safe_join(enriched, table, keys, "left")
    features = {
        "discount": col("discount_pct"),
        "no_discount": isnull("discount_pct").cast("int"),
        "class_lift": expr("log1p(own_class) - log1p(usual_class * own_total)"),
        "subclass_lift": expr(
            "log1p(own_subclass) - log1p(usual_subclass * own_total)"
        ),
        "eagerness": _excess_acceptance("customer_id", base_rate),
        "channel_pull": _excess_acceptance("channel", base_rate),
    }
    return (
        enriched.withColumns(features)
        .select(*offers.columns, *FEATURES)
        .fillna(0, FEATURES)
    )


def predict_acceptance(
    offers: DataFrame, contents: DataFrame, catalog: Catalog
) -> DataFrame:
    """Add an acceptance `probability` to distinct offers, training on those labelled 0 or 1.

    Features are the discount, the customer's affinity for the product's categories based on the
    stored `contents`, and acceptance rates of other labelled offers by customer and by channel.
    """
    categorized = materialize(
        skew_safe_join(
            offers, catalog.listings.select("product", *SHELF), ["product"], "left"
        ),
        answers=count("label"),
        acceptances=zeroifnull(F.sum("label")),
    )
    responses = categorized.totals["answers"]
    acceptances = categorized.totals["acceptances"]
    base_rate = (acceptances + 1) / (responses + 2)
    if acceptances in (0, responses):
        return offers.withColumn("probability", lit(base_rate))

    examples = checkpointed(
        _add_features(
            categorized.frame, explode_purchases(contents, catalog), base_rate
        )
    )
    vectors = examples.withColumn("features", array_to_vector(array(*FEATURES)))
    estimator = LogisticRegression(regParam=1 / responses, maxIter=50, tol=1e-5)
    model = estimator.fit(vectors.where("label IS NOT NULL"))

    terms = (
        col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients)
    )
    log_odds = sum(terms, lit(model.intercept))
    clipped = greatest(least(log_odds, lit(MAX_LOG_ODDS)), lit(-MAX_LOG_ODDS))
    return examples.select(
        *offers.columns, (1 / (1 + exp(-clipped))).alias("probability")
    )
