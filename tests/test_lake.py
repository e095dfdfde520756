"""Tests for lake tables, table merges and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.builders import MONDAY, TUESDAY, WEDNESDAY, create_df
from tests.compare import assert_same_rows, values
from tillhouse.session import CHECKPOINT_SETTING, new_scratch_path, get_shared_folder
from tillhouse.sources.lake import IncompleteTableError, Lake, Table

SCHEMA = "day date, id string, amount int"
EXISTING_ROWS = [(MONDAY, "a", 1), (TUESDAY, "b", 2), (None, "c", 3)]


@pytest.fixture
def table(spark, lake) -> Table:
    table = lake.table("silver", "sales", partition_by="day")
    table.replace(create_df(spark, SCHEMA, EXISTING_ROWS))
    return table


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_replace_overwrites_all_existing_rows(spark, tmp_path, file_format):
    table = Lake(spark, str(tmp_path), file_format).table("sales", partition_by="day")
    for rows in (EXISTING_ROWS, EXISTING_ROWS[1:2], []):
        table.replace(create_df(spark, SCHEMA, rows))
        assert_same_rows(table.read(), create_df(spark, SCHEMA, rows))


def test_append_overwrites_existing_partition_even_with_empty_input(spark, table):
    for day, rows in [(WEDNESDAY, [("d", 4)]), (WEDNESDAY, [("e", 5)]), (None, [])]:
        table.append(create_df(spark, "id string, amount int", rows), day)
    assert values(table.read()) == [*EXISTING_ROWS[:2], (WEDNESDAY, "e", 5)]


def test_reading_partially_written_table_raises(spark, table):
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(9).selectExpr(
                "current_date() AS day", "if(id < 8, id, raise_error('disk full')) id"
            )
        )
    with pytest.raises(IncompleteTableError):
        table.read()


@pytest.mark.parametrize("name", ["..", "a/b", "", "_hidden", "*"])
def test_path_rejects_unsafe_names(lake, name):
    with pytest.raises(ValueError):
        lake.path("runs", name)


def test_complete_tables_are_registered_as_sql_views(spark, lake, table):
    assert lake.create_views() == ["silver_sales"]
    assert spark.sql("SELECT sum(amount) FROM silver_sales").first() == (6,)


def fake_cluster_session(conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: conf.get(CHECKPOINT_SETTING)
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_shared_checkpoint_directory():
    assert new_scratch_path(
        fake_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared/"}), "x"
    ).startswith("hdfs:///shared/")
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(fake_cluster_session({}))
