"""Tests that the read cost of a small batch does not grow with unrelated history."""

import pytest
from pyspark.sql import functions as F

from tests.support import add_file, recorded_scans, task, write_dataset
from tests.worked_examples import action_on_day
from visitloom.registry import discover_queries
from visitloom.sources.dataset import ACTIONS, TASKS, USERS
from visitloom.sources.folders import Folder
from visitloom.sources.upserts import KeyedTable, UpsertStore, partition_by_bucket

NOTES = KeyedTable("notes", "note bigint")


def make_purchase(day: int, session_id: str) -> dict:
    return action_on_day(
        day,
        session_id,
        click_category_id=1,
        click_product_id=1,
        order_product_ids="1",
        pay_product_ids="1",
    )


@pytest.fixture(scope="module")
def other_sessions(spark) -> list[str]:
    """Return session IDs that do not share a bucket with "small"."""
    ids_df = spark.range(30).select(
        F.col("id").cast("string"), F.lit("small").alias("small")
    )
    return [
        row.id
        for row in ids_df.filter(
            partition_by_bucket("id")() != partition_by_bucket("small")()
        ).collect()
    ]


@pytest.mark.parametrize(
    "name",
    [
        "stream_session_rollup",
        "stream_session_aggr_stat",
        "stream_hourly_city_traffic",
        "stream_category_trend",
        "stream_click_blocklist",
        "stream_order_payment_match",
        "upsert_session_table",
    ],
)
def test_files_read_per_batch_do_not_grow_with_history(
    shuffling_spark, tmp_path, other_sessions, name
):
    def count_files_read(case: str, history: list[dict]) -> int:
        tables = {
            ACTIONS: [make_purchase(28, "small"), *history],
            USERS: [{"user_id": 1}],
            TASKS: [task(1)],
        }
        dataset_dir = write_dataset(tmp_path / case, tables)
        output_dir = f"{tmp_path}/{case}-output"
        options = {"output": output_dir} | (
            {} if name.startswith("stream") else {"single_days": 0}
        )
        discover_queries()[name](shuffling_spark, dataset_dir, **options)
        add_file(
            dataset_dir, ACTIONS, [make_purchase(28, "small") | {"date": "2024-03-29"}]
        )
        with recorded_scans(shuffling_spark) as scans:
            discover_queries()[name](shuffling_spark, dataset_dir, **options)
        return sum(scan.files for scan in scans if output_dir in scan.description)

    history = [
        make_purchase(day, session_id)
        for day, session_id in zip(range(1, 21), other_sessions)
    ]
    files_without_history = count_files_read("short", [])
    files_with_history = count_files_read("long", history)
    assert files_without_history == files_with_history and (
        files_without_history > 0 or name == "stream_session_rollup"
    )


def test_finds_latest_commit_without_directory_listing(spark, tmp_path, monkeypatch):
    writer = UpsertStore(spark, str(tmp_path))
    for batch_id in range(100):
        with writer.commit(f"batch-{batch_id}"):
            pass

    exists_calls, original_exists = [], Folder.exists
    monkeypatch.setattr(
        Folder,
        "exists",
        lambda folder: exists_calls.append(folder) or original_exists(folder),
    )
    monkeypatch.delattr(Folder, "names")
    assert writer.last_label() == "batch-99" and len(exists_calls) == 1
    assert (
        UpsertStore(spark, str(tmp_path)).last_label() == "batch-99"
        and len(exists_calls) < 17
    )


def test_store_cleans_up_only_its_own_superseded_folders(spark, tmp_path):
    for _ in range(2):
        store = UpsertStore(spark, str(tmp_path), [NOTES], merge_every=2)
        with store.commit("note") as write:
            write(NOTES, spark.range(1).toDF("note"))
    assert len(store.superseded()) == 2
    (remaining_folder,) = store.free_own()
    assert (
        "/0000000001-" in remaining_folder.path
        and remaining_folder.exists()
        and store.read(NOTES).count() == 2
    )
