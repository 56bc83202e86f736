"""Purchase counts before and after an offer, for the treatment and control groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, unix_date

from basketweave.functions.dates import utc_date
from basketweave.operators.joins import skew_safe_join
from basketweave.operators.ordering import top_k
from basketweave.operators.purchases import explode_listings
from basketweave.runtime.staging import checkpointed, materialize

JOIN_KEYS = ["customer_id", "listing"]


def count_purchases_around_offers(
    offers: DataFrame, contents: DataFrame, group_cols: list[str], days: int
) -> DataFrame:
    """Aggregate offers, and treatment and control purchases before and after, by `group_cols`.

    Only a customer's first offer of a listing counts. Its control group is all purchasing customers
    never offered that listing. Control purchases are pre-aggregated by listing and day to avoid
    joining each offer to individual customers.
    """
    dated_contents = contents.withColumn("day", unix_date(utc_date("bought_at")))
    daily_sales = checkpointed(
        explode_listings(dated_contents)
        .groupBy(*JOIN_KEYS, "day")
        .agg(count("*").alias("sold"))
    )
    customers = materialize(daily_sales.select("customer_id").distinct())
    deduplicated_offers = top_k(
        offers.dropna(subset=JOIN_KEYS), JOIN_KEYS, ["shown_at", "offer_id"], 1
    )
    shown_day = unix_date(utc_date("shown_at")).alias("shown")
    first_offers = checkpointed(
        deduplicated_offers.join(customers.lookup, "customer_id").select(
            *JOIN_KEYS, *group_cols, shown_day
        )
    )
    control_sizes = first_offers.groupBy("listing").agg(
        (customers.rows - count("*")).alias("controls")
    )
    eligible_offers = skew_safe_join(
        first_offers,
        materialize(control_sizes.where("controls > 0")),
        ["listing"],
        is_stored=True,
    )

    campaigns = checkpointed(
        eligible_offers.groupBy(*group_cols, "listing", "shown", "controls").agg(
            count("*").alias("offers")
        )
    )
    control_sales = daily_sales.join(first_offers, JOIN_KEYS, "left_anti")
    control_totals = control_sales.groupBy("listing", "day").agg(
        F.sum("sold").alias("sold")
    )
    campaign_days = campaigns.selectExpr(
        "*", f"explode(sequence(shown - {days}, shown + {days})) AS day"
    )
    control_metrics = campaign_days.join(control_totals, ["listing", "day"]).selectExpr(
        *group_cols, "day - shown AS lag", "offers * (sold / controls) AS control"
    )
    treatment_metrics = eligible_offers.join(daily_sales, JOIN_KEYS).selectExpr(
        *group_cols, "day - shown AS lag", "sold AS purchases"
    )
    combined = campaigns.select(*group_cols, "offers")
    for metrics in (treatment_metrics, control_metrics):
        combined = combined.unionByName(metrics, allowMissingColumns=True)
    sum_exprs = [
        expr(
            f"zeroifnull(sum(if({sign}lag BETWEEN 1 AND {days}, {metric}, 0))) AS {metric}_{period}"
        )
        for metric in ("purchases", "control")
        for period, sign in (("before", "-"), ("after", "+"))
    ]
    return combined.groupBy(group_cols).agg(F.sum("offers").alias("offers"), *sum_exprs)
