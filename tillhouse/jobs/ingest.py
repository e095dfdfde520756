"""Ingest source system deliveries into bronze, and report ingestion counts and rejects."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.session import CONCURRENT_ACTIONS, run_concurrently
from tillhouse.sources.bronze import FEEDS, Bronze, Feed, load_dates
from tillhouse.sources.lake import IncompleteTableError, Lake
from tillhouse.sources.raw import Tables


def land_load(lake: Lake, deliveries: Tables, load_date: date) -> dict[str, DataFrame]:
    """Ingest one load from all four sources and return the raw tables. A source with no data yields an empty table."""
    ingest_tasks = [
        partial(Bronze(lake, feed).land, deliveries[feed.deliveries], load_date)
        for feed in FEEDS
    ]
    run_concurrently(lake.spark, ingest_tasks)
    return read_bronze_tables(lake, [load_date])


def read_bronze_tables(lake: Lake, loads: Sequence[date]) -> dict[str, DataFrame]:
    """Read the four raw tables from bronze for the given loads. Each load must exist for at least one source."""
    loads_by_dataset = {
        feed.dataset: set(loads).intersection(Bronze(lake, feed).loads())
        for feed in FEEDS
    }
    if missing := set(loads).difference(*loads_by_dataset.values()):
        raise IncompleteTableError(f"Nothing has landed for {min(missing)}.")
    return {
        feed.dataset: Bronze(lake, feed).read(loads_by_dataset[feed.dataset])
        for feed in FEEDS
    }


def land_feed(lake: Lake, feed: Feed, deliveries: DataFrame) -> list[date]:
    """Ingest every load delivered by one source and return the load dates.

    A large backlog is first staged and partitioned by load date, so each load scans only its own partition.
    """
    loads = load_dates(deliveries)
    if len(loads) > CONCURRENT_ACTIONS:
        deliveries = lake.stage(feed.deliveries, deliveries, partition_by="load_date")
    run_concurrently(
        lake.spark,
        [partial(Bronze(lake, feed).land, deliveries, load) for load in loads],
    )
    return loads


def land_all(lake: Lake, deliveries: Tables) -> DataFrame:
    """Ingest all sources and return the counts of deliveries, landed rows and rejects per source and load date."""

    def land_and_count(feed: Feed) -> DataFrame:
        deliveries_df = deliveries[feed.deliveries]
        bronze = Bronze(lake, feed)
        loads = land_feed(lake, feed, deliveries_df)
        metric_dfs = {
            "deliveries": deliveries_df,
            "rows_landed": bronze.read(loads),
            "rejects": bronze.rejects(loads),
        }
        return (
            union_all(
                df.select("load_date", F.lit(name).alias("kind"))
                for name, df in metric_dfs.items()
            )
            .groupBy(F.lit(feed.dataset).alias("source"), "load_date")
            .agg(
                *(F.expr(f"count_if(kind = '{name}') AS {name}") for name in metric_dfs)
            )
        )

    return union_all(
        run_concurrently(lake.spark, [partial(land_and_count, feed) for feed in FEEDS])
    )


def read_bronze_rejects(lake: Lake) -> DataFrame:
    """Return all lines and pages rejected during ingestion, with the details the source needs to resend them."""

    def read_feed_rejects(feed: Feed) -> DataFrame:
        bronze = Bronze(lake, feed)
        renames = {feed.id_column: "delivery_id", "line": "text", "body": "text"}
        return (
            bronze.rejects(bronze.loads())
            .withColumnsRenamed(renames)
            .withColumn("source", F.lit(feed.dataset))
        )

    rejects = union_all(map(read_feed_rejects, FEEDS))
    return rejects.select(
        "source", "load_date", "delivery_id", "file_path", "data_line", "reason", "text"
    )
