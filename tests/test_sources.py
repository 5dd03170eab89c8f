"""Tests for file, catalog and database sources, the upsert store and synthetic data. The database runs in-process."""

import datetime as dt

import pytest

from tests import synthetic
from tests.support import get_executed_plan, collect_sorted_rows
from visitloom.reports.quality import build_action_quality_report
from visitloom.schemas import RAW_ACTIONS_SCHEMA, USERS_SCHEMA, check_schema
from visitloom.sources import dataset
from visitloom.sources.catalog import publish_actions, scan_published_actions
from visitloom.sources.tables import CatalogTable, TableNotFoundError, create_local_df
from visitloom.sources.upserts import KeyedTable, UpsertStore

DAY = dt.date(2024, 3, 10)
PRICES = KeyedTable("prices", "item bigint, price bigint", key=("item",))
NOTES = KeyedTable("notes", "note bigint")


def test_published_actions_are_complete_and_support_partition_pruning(
    spark, awkward_data, tmp_path
):
    actions = dataset.read_actions(spark, awkward_data)
    publish_actions(actions, "published", str(tmp_path / "published"))
    assert collect_sorted_rows(
        CatalogTable(spark, "published").read_actions()
    ) == collect_sorted_rows(actions)
    assert "PartitionFilters: [isnotnull(valid_date" in get_executed_plan(
        scan_published_actions(spark, "published", DAY, DAY)
    )
    with pytest.raises(TableNotFoundError, match="unpublished"):
        scan_published_actions(spark, "unpublished", DAY, DAY)


def test_upserts_keep_latest_row_per_key_after_compaction(spark, tmp_path):
    store = UpsertStore(spark, str(tmp_path), [PRICES, NOTES], merge_every=2)
    for step, (item, price) in enumerate(
        [(1, 10), (None, 20), (1, None), (2, 40), (2, 50)]
    ):
        with store.commit(f"step_{step}") as write:
            write(PRICES, create_local_df(spark, [(item, price)], PRICES.schema))
            if step != 1:
                write(NOTES, spark.range(1).toDF("note"))
    assert collect_sorted_rows(store.read(PRICES)) == [(1, None), (2, 50), (None, 20)]
    assert collect_sorted_rows(
        store.read(PRICES, matching=spark.range(2, 9).toDF("item"))
    ) == [(2, 50)]
    assert store.read(NOTES).count() == 4
    assert store.last_label() == "step_4"
    assert (
        len({path.rpartition("/")[0] for path in store.read(PRICES).inputFiles()}) == 2
    )


def test_interrupted_commit_is_not_visible_to_readers(spark, tmp_path):
    store = UpsertStore(spark, str(tmp_path), [NOTES])
    with pytest.raises(InterruptedError), store.commit("first") as write:
        write(NOTES, spark.range(5).toDF("note"))
        raise InterruptedError
    assert store.last_label() is None and store.read(NOTES).count() == 0
    with store.commit("first") as write:
        write(NOTES, spark.range(2).toDF("note"))
    assert store.read(NOTES).count() == 2


def test_synthetic_data_is_valid_and_depends_only_on_seed(spark):
    def generate_tables(num_partitions: int, seed: int):
        user_ids = spark.range(30, numPartitions=num_partitions).toDF("user_id")
        return synthetic.generate_actions(
            user_ids, DAY, seed=seed
        ), synthetic.generate_users(user_ids, seed)

    actions, users = generate_tables(1, seed=1)
    check_schema(actions.schema, RAW_ACTIONS_SCHEMA, "actions")
    check_schema(users.schema, USERS_SCHEMA, "users")
    assert actions.select("session_id").distinct().count() == 300
    assert (
        build_action_quality_report(actions, users).filter("failing_rows > 0").count()
        == 0
    )
    for df, same_seed_df, other_seed_df in zip(
        (actions, users), generate_tables(5, seed=1), generate_tables(1, seed=2)
    ):
        assert (
            collect_sorted_rows(df)
            == collect_sorted_rows(same_seed_df)
            != collect_sorted_rows(other_seed_df)
        )
