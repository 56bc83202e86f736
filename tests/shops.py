"""Builders for small test datasets. All products, customers and receipts are synthetic."""

import random
from datetime import datetime, timedelta, timezone
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from basketweave.sources.tables import SCHEMAS

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}

SKEWED_CUSTOMER_ID = 7_000_000_000

# 'Organic' has two parent classes, 'Fruit' is both a class and a subclass, and 'Garden' has no sales.
CATEGORY_TREE = {
    "Fruit": ["Pome", "Citrus", "Berries", "Organic"],
    "Dairy": ["Milk", "Cheese", "Yoghurt", "Organic"],
    "Bakery": ["Bread", "Cake", "Rolls"],
    "Drinks": ["Tea", "Fruit", "Wasser "],
    "Épicerie": ["Öl", "调料", "pasta"],
    "Home": ["Soap", "Candles"],
    "Garden": ["Seeds"],
}
INVALID_CATEGORY_PATHS = [
    None,
    [],
    ["Fruit"],
    ["?", "Pome"],
    ["Fruit", ""],
    ["Fruit", None],
    [None, "Tea"],
]
# Synthetic product names with deliberate case, whitespace and spelling errors.
TYPOS = ["MILK DAIRY 0", " milk dairy 0\t", "milk dary 0"]
UNMATCHED_ENTRIES = [None, "", " ", "bag fee", *TYPOS, "x" * 300]
# Maps a product name prefix to a frequently co-purchased product.
CO_PURCHASED_PRODUCTS = {
    "bread": "milk dairy 0",
    "tea": "cake bakery 0",
    "cake": "öl épicerie 0",
}


def utc_datetime(month: int, day: int = 1, hour: int = 0, year: int = 2025) -> datetime:
    """Return a timezone-aware UTC datetime."""
    return datetime(year, month, day, hour, tzinfo=timezone.utc)


def append_parquet_file(folder: Path, table_name: str, rows: list[tuple]) -> None:
    """Append a Parquet file to a table. Rows must match the column order of its schema."""
    fields = (field.split() for field in SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def write_dataset(folder: Path, **tables: list[tuple]) -> str:
    """Write each table as two Parquet files and return the dataset path. Omitted tables are empty."""
    for table_name in SCHEMAS:
        for file_index in (0, 1):
            append_parquet_file(
                folder, table_name, tables.get(table_name, [])[file_index::2]
            )
    return str(folder)


def _add_duplicates(rows: list[tuple], rng: random.Random) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    return rng.sample(rows, len(rows))


def _make_product_master() -> list[tuple]:
    rows = [
        (
            f"{subclass.strip()} {class_name} {i}".lower(),
            [class_name, subclass, "finer"][: 2 + i % 2],
        )
        for class_name, subclasses in CATEGORY_TREE.items()
        for subclass_index, subclass in enumerate(subclasses)
        for i in range(1 + (len(class_name) + 2 * subclass_index) % 5)
    ]
    # The ligature sorts before the emoji in code point order, but after it in UTF-16 order.
    rows += [("ﬁg / dried", ["Fruit", "Berries"]), ("\U0001f353", ["Fruit", "Berries"])]
    return rows + [
        (f"oddment {i}", path) for i, path in enumerate(INVALID_CATEGORY_PATHS)
    ]


def _groceries(sold_products: list[str], rng: random.Random) -> list[str | None]:
    weights = [1 / (3 + i * 7 % len(sold_products)) for i in range(len(sold_products))]
    entries = rng.choices(sold_products, weights, k=rng.randint(1, 5))
    for prefix, co_purchased_product in CO_PURCHASED_PRODUCTS.items():
        if any(entry.startswith(prefix) for entry in entries) and rng.random() < 0.7:
            entries.append(co_purchased_product)
    return entries + rng.choices(UNMATCHED_ENTRIES, k=rng.choice([0, 0, 0, 1, 2]))


def _make_baskets(sold_products: list[str], rng: random.Random) -> list[tuple]:
    rows = []
    for i in range(420):
        customer_id = rng.choice(
            [SKEWED_CUSTOMER_ID, rng.randrange(-2, 60), rng.randrange(-2, 60)]
        )
        bought_at = utc_datetime(1) + timedelta(hours=12 * rng.randrange(730))
        upload_delay_hours = rng.choice([0, 1, 1, 1, 5, 168, 169, 500, -3])
        rows.append(
            (
                5_000_000_000 + 3 * i,
                None if i % 17 == 0 else customer_id,
                rng.choice([1, 1, 1, 2, 2, 3, None]),
                None if i % 29 == 0 else bought_at,
                bought_at + timedelta(hours=upload_delay_hours),
                _groceries(sold_products, rng),
            )
        )
    non_seed_products = [
        name for name, _ in _make_product_master() if not name.startswith("seeds")
    ]
    microsecond = timedelta(microseconds=1)
    rows += [
        (1, 70, 1, utc_datetime(3), utc_datetime(3), None),
        (2, 71, 4, utc_datetime(3), utc_datetime(3), []),
        (3, 72, 1, utc_datetime(3), utc_datetime(3), [None, ""]),
        (
            4,
            73,
            1,
            utc_datetime(3),
            utc_datetime(3),
            ["bag fee", "oddment 1", "bag fee"],
        ),
        (5, 74, 2, utc_datetime(5), utc_datetime(5), non_seed_products * 2),
        (6, 75, 2, None, utc_datetime(5), sold_products[:2]),
        (
            7,
            76,
            1,
            utc_datetime(11) - microsecond,
            utc_datetime(12) - microsecond,
            sold_products[:3],
        ),
        (8, 76, 1, utc_datetime(11), utc_datetime(12), sold_products[2:6]),
        (
            9,
            77,
            3,
            utc_datetime(7) - microsecond,
            utc_datetime(7) - microsecond,
            sold_products[5:7],
        ),
        (10, 77, 3, utc_datetime(7), utc_datetime(7), sold_products[6:9]),
        (
            11,
            None,
            3,
            utc_datetime(12, 31, 23, 1969),
            utc_datetime(2),
            ["candles home 0"],
        ),
        (12, 78, 3, utc_datetime(12, 31, 12, 9999), utc_datetime(2), sold_products[:4]),
    ]
    return _add_duplicates(rows, rng)


def _make_offers(
    baskets: list[tuple], products: list[str], rng: random.Random
) -> list[tuple]:
    rows = []
    for offer_id in range(700):
        _, customer_id, _, bought_at, uploaded_at, groceries = rng.choice(baskets)
        rows.append(
            (
                offer_id,
                90 if offer_id % 40 == 0 else customer_id,
                rng.choice(groceries if groceries and offer_id % 2 else products),
                (bought_at or uploaded_at)
                - timedelta(hours=rng.choice([-1, 0, 7, 100, 335, 336])),
                rng.choice(["app", "leaflet", "till", None]),
                rng.choice([0, 10, 50, None]),
                rng.choice([0.0, 0.25, 0.5, 0.5, 1.0, None, float("nan")]),
                rng.choice([True, False, False, None]),
            )
        )
    return _add_duplicates(rows, rng)


def _make_corrections(
    baskets: list[tuple], sold_products: list[str], rng: random.Random
) -> list[tuple]:
    basket_ids = [row[0] for row in baskets[:70]] + [900, 901, 902, 903]
    rows = []
    for correction_id in rng.sample(range(1000), 130):
        operation = rng.choice(["replace", "replace", "replace", "void", "VOID", None])
        customer_id = rng.choice([1, 2, None])
        receipt = (
            customer_id,
            1,
            utc_datetime(6),
            [*_groceries(sold_products, rng), "soap home 0"],
        )
        metadata = (
            correction_id,
            rng.choice(basket_ids),
            utc_datetime(rng.randint(1, 3)),
            operation,
        )
        rows.append(metadata + ((None,) * 4 if operation == "void" else receipt))
    return _add_duplicates(rows, rng)


def _make_category_changes(
    product_master: list[tuple], rng: random.Random
) -> list[tuple]:
    products = [name for name, _ in product_master[::3]] + ["bag fee", "never sold"]
    rows = []
    for change_id in rng.sample(range(1000), 110):
        operation = rng.choice(["upsert", "upsert", "upsert", "delete", "rename", None])
        path = None if operation == "delete" else rng.choice(product_master)[1]
        changed_at = utc_datetime(rng.choice([2, 5, 5, 11]), rng.choice([1, 1, 15]))
        rows.append((change_id, rng.choice(products), changed_at, operation, path))
    return _add_duplicates(rows, rng)


def category_lines() -> list[str]:
    """Return synthetic category file lines, including malformed, duplicate and conflicting ones."""
    valid_products = [
        (name, path)
        for name, path in _make_product_master()
        if path not in INVALID_CATEGORY_PATHS
    ]
    return [f"{name} ,\t{' / '.join(path)}" for name, path in valid_products] + [
        "",
        "no comma",
        " , Fruit/Pome",
        "magazine, ?",
        "flowers, Flowers//",
        "rice,",
        "salt, Épicerie/调料//, extra field",
        "pepper, Épicerie/调料/ /",
        "milk dairy 0, Dairy/Milk",
        "milk dairy 0, Dairy/Milk",
        "cake bakery 0, Dairy/Cheese",
        "cake bakery 0, Drinks/Tea",
        "cake bakery 1, Drinks/Tea",
    ]


@cache
def odd_tables() -> dict[str, list[tuple]]:
    """Return all tables of a small, skewed dataset where one customer has a third of the baskets."""
    rng = random.Random(20)
    product_master = _make_product_master()
    products = [name for name, _ in product_master]
    sold_products = [
        name for name in products if not name.startswith(("seeds", "candles"))
    ]
    baskets = _make_baskets(sold_products, rng)
    lines = [
        ", ".join(filter(None, row[-1] or [])) + "," * (row[0] % 2) for row in baskets
    ]
    lines[1] = "\ufeffmilk dairy 0, tea drinks 0"
    brands = ["B1", "B2", "B3", "B4", "B5", "B6", "?", None]
    part_types = ["T1", "T2", "T3", ""]
    ordered_part_ids = [None, *range(90)]
    return {
        "product_categories": product_master,
        "baskets": baskets,
        "offers": _make_offers(baskets, products, rng),
        "basket_corrections": _make_corrections(baskets, sold_products, rng),
        "category_changes": _make_category_changes(product_master, rng),
        "cardholders": [
            (
                customer_id,
                rng.choice([1, 2, 3, 4, None]),
                rng.choice([False, False, True, None]),
            )
            for customer_id in [SKEWED_CUSTOMER_ID, *range(5, 95)]
        ],
        "store_gaps": [
            (rng.choice([1, 1, 2]), rng.choice(products)) for _ in range(70)
        ],
        "basket_lines": [
            ("bBé"[i % 3] + ".txt", 997 * i, line) for i, line in enumerate(lines)
        ],
        "category_lines": list(enumerate(category_lines())),
        "orders": [
            (order_id, rng.choice([None, *range(30)])) for order_id in range(200)
        ],
        "lineitem": [
            (rng.randrange(210), rng.choice(ordered_part_ids)) for _ in range(900)
        ],
        "part": [
            (part_id, rng.choice(brands), rng.choice(part_types))
            for part_id in range(2, 120)
        ],
    }
