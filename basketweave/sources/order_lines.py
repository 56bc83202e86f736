"""Build baskets from the order, order-line and product tables of a standard sales schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, to_json

from basketweave.functions.categories import is_valid_path
from basketweave.operators.catalog import Catalog
from basketweave.operators.joins import skew_safe_join
from basketweave.operators.purchases import collect_contents


@dataclass(frozen=True)
class OrderColumnMapping:
    """Maps each required field to its column name in the source tables."""

    order_id: str
    order_customer: str
    line_order: str
    line_product: str
    product_id: str
    product_class: str
    product_subclass: str


def build_order_catalog(products: DataFrame, columns: OrderColumnMapping) -> Catalog:
    """Build a catalog from a product table with one row per product.

    Subclass names are scoped to their class: 'Organic' under two classes is two subclasses.
    """
    category_path = array(columns.product_class, columns.product_subclass)
    return Catalog.from_products(
        products.where(is_valid_path(category_path)).select(
            col(columns.product_id).alias("product"),
            col(columns.product_class).alias("class"),
            to_json(category_path).alias("subclass"),
        )
    )


def build_order_contents(
    orders: DataFrame, lines: DataFrame, catalog: Catalog, columns: OrderColumnMapping
) -> DataFrame:
    """Convert orders to basket contents with a customer_id, deduplicating products per order."""
    baskets = orders.select(columns.order_id, columns.order_customer)
    items = lines.select(columns.line_order, columns.line_product).toDF(
        "basket_id", "product"
    )
    contents = collect_contents(
        skew_safe_join(items, catalog.numbers, ["product"]), catalog
    )
    return contents.join(baskets.toDF("basket_id", "customer_id"), "basket_id")
