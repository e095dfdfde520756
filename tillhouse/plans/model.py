"""Lazy silver and gold views over the raw tables, for queries that do not need a published data lake."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.dedupe import Materializer
from tillhouse.plans import gold, silver
from tillhouse.plans.quarantine import store_regions
from tillhouse.sources.raw import SourceTables, Tables


class SalesModel:
    """Lazy plans for the main tables. Each reads only the raw tables it needs, and none is materialized.

    If ``store`` is given, it materializes the duplicate sale ids so the other sales are cleansed without a shuffle.
    """

    def __init__(self, raw: Tables, store: Materializer | None = None):
        self.raw = raw
        self._store = store

    @classmethod
    def over(cls, spark: SparkSession, data_dir: str) -> "SalesModel":
        """Create a model from the raw tables in ``data_dir``."""
        return cls(SourceTables(spark, data_dir, declared=True))

    @cached_property
    def store_sales(self) -> DataFrame:
        """Silver in-store sales."""
        return silver.STORE_SALES.clean(self.raw["store_sales"], store=self._store)

    @cached_property
    def online_sales(self) -> DataFrame:
        """Silver online orders."""
        return silver.ONLINE_SALES.clean(self.raw["online_sales"], store=self._store)

    @cached_property
    def catalog(self) -> DataFrame:
        """The silver product catalog."""
        return silver.PRODUCT_CATALOG.clean(self.raw["product_catalog"])

    @cached_property
    def stores(self) -> DataFrame:
        """The silver store master."""
        return silver.STORE_MASTER.clean(self.raw["store_master"])

    @cached_property
    def sales(self) -> DataFrame:
        """The sales fact table covering both channels."""
        stores = store_regions(self.stores) if self._store else self.stores
        return silver.unify_sales(self.store_sales, self.online_sales, stores)

    @cached_property
    def anonymous_sales(self) -> DataFrame:
        """The sales fact table without ``customer_id``, so fewer columns are read and shuffled."""
        store_sales = silver.STORE_SALES.clean(
            self.raw["store_sales"], up_to="total_amount"
        )
        online_sales = silver.ONLINE_SALES.clean(
            self.raw["online_sales"], up_to="order_total"
        )
        return silver.unify_sales(store_sales, online_sales, self.stores).drop(
            "customer_id"
        )

    @cached_property
    def daily_sales(self) -> DataFrame:
        """Daily sales aggregates without cost and margin."""
        return gold.daily_sales(self.anonymous_sales)

    @cached_property
    def daily_performance(self) -> DataFrame:
        """Daily sales aggregates with all measures."""
        return gold.sales_performance_daily(self.anonymous_sales, self.catalog)

    @cached_property
    def product_revenues(self) -> DataFrame:
        """Totals per product without order and customer counts."""
        return gold.with_product_details(
            gold.product_sales(self.anonymous_sales), self.catalog
        )

    @cached_property
    def products(self) -> DataFrame:
        """Totals per product."""
        return gold.product_totals(self.sales, self.catalog)

    @cached_property
    def regions(self) -> DataFrame:
        """Totals per region."""
        return gold.regional_insights(self.sales)
