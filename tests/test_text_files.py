"""Tests for the basket and category file readers and the end-to-end job that uses them."""

import hashlib
import json

import pytest

from basketweave.cli import main
from basketweave.plans.text_files import recommend_from_files
from basketweave.sources.text import read_baskets, read_categories
from tests import brute_force
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.shops import category_lines, odd_tables


def write_lines(path, lines) -> str:
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def test_basket_lines_are_split_and_stripped(spark, tmp_path):
    # Synthetic lines with deliberately irregular formatting.
    cases = [
        ("milk, bread ,\tmilk\x00", ["milk", "bread", "milk"]),
        ("", []),
        (" , ,,", []),
        ('"salt, fine",,', ['"salt', 'fine"']),
        (" Tea  bags, café", [" Tea  bags", "café"]),
    ]
    baskets_df = read_baskets(
        spark, write_lines(tmp_path / "baskets", (line for line, _ in cases))
    )
    assert_rows_equal(baskets_df, enumerate(items for _, items in cases))


def test_basket_ids_are_sequential_across_files_and_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 500)
    configure("spark.sql.files.openCostInBytes", 0)
    line_counts = {
        "Z.txt": 3,
        "a b.txt": 400,
        "a!.txt": 1,
        "a+.txt": 2,
        "b.txt": 0,
        "é.txt": 90,
    }
    expected_baskets = []
    for filename, line_count in line_counts.items():
        lines = [f"{filename} {line_number}" for line_number in range(line_count)]
        write_lines(tmp_path / filename, lines)
        expected_baskets += [[line] for line in lines]
    assert_rows_equal(read_baskets(spark, str(tmp_path)), enumerate(expected_baskets))


def test_invalid_category_lines_are_dropped_and_counted(spark, tmp_path):
    # Synthetic lines with deliberate formatting errors.
    valid_cases = {
        " hot/cold pack ,Home / First aid/ Gel ": (
            "hot/cold pack",
            ["Home", "First aid", "Gel"],
        ),
        "salt,Pantry/Spices//,ignored": ("salt", ["Pantry", "Spices"]),
        "salt,Pantry/Spices/ /": ("salt", ["Pantry", "Spices", ""]),
    }
    malformed = ["", "no comma", " ,Pantry/Spices"]
    uncategorized = ["a,", "b,?", "c,Pantry/", "d,Pantry/?", "e,/Spices"]
    lines = [*malformed, *valid_cases, *uncategorized, *valid_cases]
    result = read_categories(spark, write_lines(tmp_path / "categories", lines))
    assert (result.malformed_lines, result.uncategorized_lines) == (3, 5)
    assert_rows_equal(
        result.categories,
        [(name, path, *path[:2]) for name, path in valid_cases.values()] * 2,
    )


@pytest.mark.parametrize("can_broadcast", [True, False])
def test_recommend_from_files_matches_brute_force(
    spark, request, tmp_path, can_broadcast
):
    lines = [line for *_, line in odd_tables()["basket_lines"]]
    basket_path = write_lines(tmp_path / "baskets", lines)
    category_path = write_lines(tmp_path / "categories", category_lines())
    listings = collect_sorted_rows(
        read_categories(spark, category_path).categories.drop("categories")
    )
    baskets = [
        (
            int(hashlib.md5(f"{basket_id}:7".encode()).hexdigest()[:8], 16) % 150,
            [entry.strip(" \t") for entry in line.split(",")],
        )
        for basket_id, line in enumerate(lines)
    ]
    if not can_broadcast:
        request.getfixturevalue("without_broadcasts")
    recommendations_df = recommend_from_files(
        spark, basket_path, category_path, customers=150, seed=7
    )
    assert_rows_equal(
        recommendations_df, brute_force.compute_recommendations(baskets, listings)
    )


@pytest.mark.usefixtures("spark")
def test_cli_writes_nested_recommendations(tmp_path):
    categories = ["apple, Fruit/Pome", "pear, Fruit/Pome", "soap, Home/Soap"]
    paths = write_lines(tmp_path / "b", ["apple"]), write_lines(
        tmp_path / "c", categories
    )
    options = [
        "--customers",
        "1",
        "--limits.length",
        "1",
        "--nested",
        "--format",
        "json",
    ]
    main(
        ["recommend_from_files", *paths, *options, "--output", str(tmp_path / "lists")]
    )
    output_json = "".join(
        part.read_text() for part in (tmp_path / "lists").glob("*.json")
    )
    expected = {
        "customer_id": 0,
        "recommendations": [{"product": "pear", "similarity": 1.0}],
    }
    assert json.loads(output_json) == expected
