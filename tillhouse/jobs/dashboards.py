"""Export dashboard data as one small CSV table per visual, computed from the published gold tables."""

from collections.abc import Callable, Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.jobs.publish import DAILY_FACT, find_stale_tables
from tillhouse.jobs.validate import SCORECARD
from tillhouse.operators.frames import union_all
from tillhouse.plans.gold import dim_date
from tillhouse.quality.scorecard import health_kpis
from tillhouse.reports import periods, products, regions, sales
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_files import read_csv, write_quoted_csv
from tillhouse.sources.lake import IncompleteTableError, Lake


class Visual(NamedTuple):
    """A chart, table or row of cards, defined by its source gold table and the transformation applied to it."""

    page: str
    name: str
    table: str
    plan: Callable[[DataFrame], DataFrame] = lambda df: df

    def folder(self, lake: Lake) -> str:
        """Return the export path for this visual's data."""
        return lake.path("dashboards", self.page, self.name)


VISUALS = (
    Visual("sales", "kpi_cards", DAILY_FACT, sales.kpi_cards),
    Visual("sales", "calendar", DAILY_FACT, dim_date),
    Visual("sales", "revenue_over_time", DAILY_FACT, sales.revenue_over_time),
    Visual("sales", "smoothed_trend", DAILY_FACT, sales.smoothed_trend),
    Visual("sales", "revenue_by_channel", DAILY_FACT, sales.revenue_by_channel),
    Visual("sales", "revenue_vs_margin", DAILY_FACT, sales.revenue_vs_margin),
    Visual("sales", "revenue_to_date", DAILY_FACT, periods.revenue_to_date),
    Visual("sales", "rolling_7_days", DAILY_FACT, periods.rolling_revenue),
    Visual("sales", "month_over_month", DAILY_FACT, periods.month_over_month),
    Visual("sales", "year_over_year", DAILY_FACT, periods.year_over_year),
    Visual("sales", "online_share", DAILY_FACT, sales.online_share_by_month),
    Visual("sales", "top_bottom_days", DAILY_FACT, sales.top_bottom_days),
    Visual("product", "kpi_cards", "product_trends", products.kpi_cards),
    Visual("product", "top_products", "product_trends", products.top_products),
    Visual("product", "top_names", "product_trends", products.top_names),
    Visual("product", "category_treemap", "product_trends", products.category_treemap),
    Visual("product", "category_ranks", "product_trends", products.category_ranks),
    Visual("product", "category_trend", "category_trends_monthly"),
    Visual("region", "kpi_cards", "regional_insights", regions.kpi_cards),
    Visual("region", "top_regions", "regional_insights", regions.top_regions),
    Visual("region", "detail_table", "regional_insights", regions.detail_table),
    Visual("region", "channel_shares", "regional_channel_mix", regions.channel_shares),
    Visual("quality", "health_kpis", SCORECARD, health_kpis),
    Visual("quality", "scorecard", SCORECARD),
)
PAGES = tuple(dict.fromkeys(visual.page for visual in VISUALS))


def export_dashboards(lake: Lake, pages: Collection[str] = PAGES) -> list[Visual]:
    """Overwrite ``dashboards/<page>/<visual>`` for every visual on the given pages, and return those visuals.

    Pages must be consistent with each other, so nothing is exported if any source table is missing or stale.
    """
    visuals = [visual for visual in VISUALS if visual.page in pages]
    required_tables = {visual.table for visual in visuals}
    if stale_tables := [
        name for name in find_stale_tables(lake) if name in required_tables
    ]:
        raise IncompleteTableError(
            f"Merged sales have yet to reach {', '.join(stale_tables)}."
        )
    gold_tables = {name: lake.gold(name).read() for name in required_tables}

    def export_visual(visual: Visual) -> None:
        write_quoted_csv(
            visual.plan(gold_tables[visual.table]),
            visual.folder(lake),
            mode="overwrite",
        )

    run_concurrently(lake.spark, [partial(export_visual, visual) for visual in visuals])
    return visuals


def read_export(lake: Lake, visual: Visual) -> DataFrame:
    """Read a visual's exported CSV with schema inference, as a spreadsheet or BI tool would."""
    return read_csv(lake.spark, visual.folder(lake), infer_types=True, multiLine=True)


def export_summary(lake: Lake, visuals: list[Visual]) -> DataFrame:
    """Read back each visual's export and return its column names and row count."""

    def summarise_visual(visual: Visual) -> DataFrame:
        df = read_export(lake, visual)
        return df.agg(
            F.lit(visual.page).alias("page"),
            F.lit(visual.name).alias("visual"),
            F.lit(",".join(df.columns)).alias("columns"),
            F.count("*").alias("row_count"),
        )

    return union_all(
        run_concurrently(
            lake.spark, [partial(summarise_visual, visual) for visual in visuals]
        )
    )
