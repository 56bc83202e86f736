"""Tests for the CLI options generated from job definitions."""

from datetime import date

import pytest

from basketweave.cli import build_parser, main
from basketweave.plans.registry import discover_jobs


def test_help_lists_all_jobs():
    help_text = build_parser().format_help()
    assert all(job_name in help_text for job_name in discover_jobs())


def test_parses_date_and_list_arguments():
    arguments = [
        "holdout_evaluation",
        "shop",
        "--test-from",
        "2025-06-01",
        "--cutoffs",
        "1",
        "3",
    ]
    options = build_parser().parse_args(arguments)
    assert (options.data_dir, options.cutoffs) == ("shop", [1, 3])
    assert options.test_from == date(2025, 6, 1)


@pytest.mark.usefixtures("spark")
def test_prints_result_when_no_output_path_is_given(odd_shop, capsys):
    main(["taxonomy_violations", odd_shop])
    assert "split_subclass" in capsys.readouterr().out
