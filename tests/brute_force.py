"""Brute-force Python reference implementations that favor clarity over speed."""

import math
from collections import Counter
from fractions import Fraction
from itertools import permutations

import numpy as np
import pyarrow.parquet as pq

Listing = tuple[str, str, str]


def read_rows(data_dir: str, name: str) -> list[dict]:
    """Read a Parquet table into a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_known_products(data_dir: str) -> dict[str, tuple[str, str]]:
    """Map each product with a valid category path to its (class, subclass)."""
    category_rows = read_rows(data_dir, "product_categories")
    paths = {
        row["product"]: tuple(row["categories"] or ())[:2] for row in category_rows
    }
    return {
        product: path
        for product, path in paths.items()
        if len(path) == 2 and not {None, "", "?"} & set(path)
    }


def purchases(data_dir: str) -> list[dict]:
    """Return deduplicated baskets with their set of known `products`, dropping those with none."""
    known_products = read_known_products(data_dir).keys()
    baskets = {row["basket_id"]: row for row in read_rows(data_dir, "baskets")}.values()
    matched = (
        {**row, "products": known_products & set(row["groceries"] or ())}
        for row in baskets
    )
    return [row for row in matched if row["products"]]


def pair_counts(transactions) -> Counter:
    """Count the transactions containing each ordered pair of distinct items."""
    return Counter(
        pair for items in transactions for pair in permutations(set(items), 2)
    )


def rules(transactions: list[set]) -> set[tuple]:
    """Return the (lhs, rhs) pairs with at least 1% support and 40% confidence."""
    item_counts = Counter(item for items in transactions for item in items)
    return {
        (lhs, rhs)
        for (lhs, rhs), freq in pair_counts(transactions).items()
        if freq * 100 >= len(transactions) and freq * 100 >= 40 * item_counts[lhs]
    }


def compute_relative_spending(
    amounts: dict[int, Counter], subclasses: list[str]
) -> dict[int, list[float]]:
    """Return each customer's spending share per subclass, divided by the mean share."""
    shares = {
        customer: [
            Fraction(spending[subclass], spending.total()) for subclass in subclasses
        ]
        for customer, spending in amounts.items()
    }
    means = [math.fsum(column) / len(shares) for column in zip(*shares.values())]
    return {
        customer: [
            share / mean if mean else 0.0 for share, mean in zip(customer_shares, means)
        ]
        for customer, customer_shares in shares.items()
    }


def compute_unit_customer_vectors(data_dir: str) -> tuple[list[int], np.ndarray]:
    """Return sorted customer IDs and their L2-normalized relative spending vectors."""
    known_products = read_known_products(data_dir)
    amounts = {}
    for basket in purchases(data_dir):
        if basket["customer_id"] is not None:
            spending = amounts.setdefault(basket["customer_id"], Counter())
            spending.update(
                known_products[product][1] for product in basket["products"]
            )
    vectors = compute_relative_spending(
        amounts, sorted({subclass for _, subclass in known_products.values()})
    )
    matrix = np.array([vectors[customer] for customer in sorted(vectors)])
    return sorted(vectors), matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def select_diverse(
    candidates: list[Listing], length: int = 10, per_class: int = 2
) -> list[Listing]:
    """Greedily select (product, class, subclass) candidates in order, within diversity limits."""
    selected = []
    for candidate in candidates:
        product_count, class_count, subclass_count = (
            sum(listing[field] == candidate[field] for listing in selected)
            for field in range(3)
        )
        if not product_count and not subclass_count and class_count < per_class:
            selected.append(candidate)
    return selected[:length]


def compute_recommendations(
    baskets: list[tuple[int, list[str]]], listings: list[Listing]
) -> list[tuple]:
    """Score every customer against every listing; return (customer, rank, product, similarity)."""
    contents = [
        (customer, [listing for listing in listings if listing[0] in items])
        for customer, items in baskets
    ]
    contents = [(customer, matched) for customer, matched in contents if matched]
    class_rules, subclass_rules = (
        rules([{listing[field] for listing in matched} for _, matched in contents])
        for field in (1, 2)
    )
    subclasses = sorted({listing[2] for _, matched in contents for listing in matched})
    amounts, purchased = {}, {}
    for customer, matched in contents:
        amounts.setdefault(customer, Counter()).update(
            listing[2] for listing in matched
        )
        purchased.setdefault(customer, set()).update(listing[0] for listing in matched)

    def compute_affinity(listing: Listing, subclass: str) -> float:
        parent_classes = {other[1] for other in listings if other[2] == subclass}
        cases = [
            (subclass == listing[2], 1.0),
            (listing[1] in parent_classes, 0.5),
            ((subclass, listing[2]) in subclass_rules, 1.0),
            (
                any((parent, listing[1]) in class_rules for parent in parent_classes),
                0.25,
            ),
        ]
        return next((weight for applies, weight in cases if applies), 0.0)

    product_vectors = {
        listing: [compute_affinity(listing, subclass) for subclass in subclasses]
        for listing in listings
    }
    rows = []
    for customer, x in compute_relative_spending(amounts, subclasses).items():
        similarities = {
            listing: (
                float(np.dot(x, y)) / math.hypot(*x) / math.hypot(*y)
                if any(y)
                else None
            )
            for listing, y in product_vectors.items()
            if listing[0] not in purchased[customer]
        }
        scores = {
            listing: -1 if value is None else round(value, 9)
            for listing, value in similarities.items()
        }
        selected = select_diverse(
            sorted(similarities, key=lambda listing: (-scores[listing], listing))
        )
        rows += [
            (customer, rank, listing[0], similarities[listing])
            for rank, listing in enumerate(selected, 1)
        ]
    return rows


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance between two strings."""
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]
