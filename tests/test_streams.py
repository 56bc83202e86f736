"""Streaming results match a full batch run, regardless of arrival order or restarts."""

from pathlib import Path

import pytest
from pyspark import Broadcast
from basketweave.plans import streams_sql
from basketweave.plans.shop import RetailDataset
from basketweave.plans.text_files import update_vocabulary_from_files
from basketweave.runtime.parallel import run_concurrently
from basketweave.runtime.staging import releasing_broadcasts, broadcast_value
from basketweave.sources.tables import stream_table
from basketweave.streaming.counts import DailyCountStream, PurchaseStream
from tests.compare import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tests.shops import append_parquet_file, utc_datetime, odd_tables


def deliver(input_dir: Path, offset: int) -> None:
    """Append every other basket and offer to `input_dir`, starting at `offset`.

    Each half spans the whole year, and duplicates are spread across both halves.
    """
    for table_name in ("baskets", "offers"):
        append_parquet_file(input_dir, table_name, odd_tables()[table_name][offset::2])


def test_late_baskets_are_quarantined_once(spark, odd_shop, tmp_path):
    dataset = RetailDataset(spark, odd_shop)
    job = DailyCountStream(spark, str(tmp_path), dataset.catalog)
    counts_df = job.catch_up(
        stream_table(spark, odd_shop, "baskets", files_per_batch=1)
    )
    assert job.counts.version() == 2
    assert_matches_sql(counts_df, streams_sql.DAILY_SUBCLASS_COUNTS, odd_shop)
    late_predicate = (
        "(uploaded_at BETWEEN bought_at AND bought_at + INTERVAL 168 HOURS) IS NOT TRUE"
    )
    assert_rows_equal(
        job.set_aside.read(),
        collect_sorted_rows(dataset.baskets(late_predicate).distinct()),
    )


def test_running_stream_picks_up_new_files(spark, odd_shop, tmp_path):
    job = PurchaseStream(
        spark, f"{tmp_path}/job", RetailDataset(spark, odd_shop).catalog
    )
    baskets = [
        (basket_id, 7, 1, utc_datetime(1), utc_datetime(1), ["milk dairy 0"])
        for basket_id in (1, 2)
    ]
    append_parquet_file(tmp_path, "baskets", baskets[:1])
    append_parquet_file(tmp_path / "later", "baskets", baskets)
    query = job.start(
        stream_table(spark, str(tmp_path), "baskets"), interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        new_file = next((tmp_path / "later" / "baskets.parquet").iterdir())
        new_file.rename(tmp_path / "baskets.parquet" / "arrival.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(job.result().select("basket_id"), [(1,), (2,)])


def test_batch_scoped_broadcasts_are_released(spark, monkeypatch):
    released = []
    monkeypatch.setattr(
        Broadcast, "destroy", lambda broadcast: released.append(broadcast)
    )
    with releasing_broadcasts():
        run_concurrently(
            spark, lambda: broadcast_value(spark, 1), lambda: broadcast_value(spark, 2)
        )
    broadcast_value(spark, 3)
    assert len(released) == 2
