"""Cleanse the four raw sources and conform both sales feeds into a single fact table."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import to_utc_date
from tillhouse.functions.money import discounted_total, money_product
from tillhouse.functions.parsing import (
    parse_number,
    parse_timestamp,
    parse_whole_number,
)
from tillhouse.functions.text import empty_to_null, title_case, trimmed
from tillhouse.operators.dedupe import (
    Materializer,
    deduplicate_by_key,
    split_duplicate_candidates,
)
from tillhouse.schemas import (
    IN_STORE,
    KEY_COLUMN,
    ONLINE,
    PLACEHOLDER_PRODUCT,
    PLACEHOLDER_STORE,
    RAW_COLUMNS,
)
from tillhouse.sources.raw import cast_columns_to_string

SALES_KEY = ("channel", "sale_id")

# Column name template that repair expressions use to access a parsed column's raw string.
_RAW_COLUMN_TEMPLATE = "_sent_{}"


@dataclass(frozen=True)
class CleansingSpec:
    """Rules for cleansing one raw source into its silver table, shared by batch, quarantine and streaming."""

    dataset: str
    #: Parsers for the columns that need type conversion or normalization.
    parsers: Mapping[str, Callable[[str], Column]]
    #: SQL predicates that a valid row must satisfy. The first failing rule's name is the rejection reason.
    rules: Mapping[str, str]
    #: Deduplication keeps the first valid row per key, sorted by these columns ascending with nulls last.
    survivor_columns: tuple[str, ...]
    #: Expressions that fill in values before validation.
    repairs: Callable[[], Mapping[str, Column]] = dict
    #: Derived columns added after deduplication.
    additions: Callable[[], Mapping[str, Column]] = dict

    @property
    def key(self) -> str:
        """The primary key column."""
        return KEY_COLUMN[self.dataset]

    @cached_property
    def survivor_order(self) -> list[Column]:
        """The deduplication sort order. The first valid row per key is kept."""
        return [F.asc_nulls_last(name) for name in self.survivor_columns]

    @cached_property
    def valid_first_order(self) -> list[Column]:
        """The deduplication sort order for assessed rows, with invalid rows last."""
        return [F.asc_nulls_first("reason"), *self.survivor_order]

    def convert(self, raw: DataFrame) -> DataFrame:
        """Parse the raw columns; empty and unparseable strings become null. Extra columns pass through."""
        return cast_columns_to_string(raw, self.dataset).withColumns(self._conversions)

    def assess(self, raw: DataFrame) -> DataFrame:
        """Parse, repair and validate each row, adding its first failing rule as ``reason`` (null if valid)."""
        cases = " ".join(
            f"WHEN ({rule}) IS NOT TRUE THEN '{reason}'"
            for reason, rule in self.rules.items()
        )
        reason = f"CASE {cases} END" if cases else "CAST(NULL AS string)"
        raw_cols = {
            _RAW_COLUMN_TEMPLATE.format(name): F.col(name) for name in self.parsers
        }
        converted = self.convert(
            cast_columns_to_string(raw, self.dataset).withColumns(raw_cols)
        )
        return (
            _with_columns(converted, self.repairs())
            .drop(*raw_cols)
            .selectExpr("*", f"{reason} AS reason")
        )

    def clean(
        self,
        raw: DataFrame,
        up_to: str | None = None,
        store: Materializer | None = None,
    ) -> DataFrame:
        """Build the silver table, with one valid row per key.

        Invalid rows sort last and are dropped after deduplication. An earlier filter would be pushed down below
        the conversions, causing every value to be parsed twice.

        Spark cannot prune tie-breaker columns. Set ``up_to`` to the last survivor column needed, and later ones
        are set to null instead of being read and shuffled. They cannot affect that column or any before it.

        If ``store`` is given, duplicate keys are identified eagerly and only their rows are shuffled and sorted.
        This scans ``raw`` three times, which is worthwhile when it is a large materialized table.
        """

        def assess_and_prune(df: DataFrame) -> DataFrame:
            pruned_cols = (
                self.survivor_columns[self.survivor_columns.index(up_to) + 1 :]
                if up_to
                else ()
            )
            return _with_columns(
                self.assess(df),
                {name: F.expr(f"if(false, {name}, NULL)") for name in pruned_cols},
            )

        def validate_and_deduplicate(df: DataFrame) -> DataFrame:
            return deduplicate_by_key(
                assess_and_prune(df), self.key, self.valid_first_order
            ).filter("reason IS NULL")

        if store is None:
            return self.complete(validate_and_deduplicate(raw))
        duplicate_candidates, unique_rows = self.split(raw, store)
        # Drop invalid rows with explode: unlike a filter, a generator is not pushed down below the conversions.
        valid = assess_and_prune(unique_rows).withColumn(
            "_valid", F.expr("explode(if(reason IS NULL, array(true), NULL))")
        )
        return self.complete(
            valid.drop("_valid").union(validate_and_deduplicate(duplicate_candidates))
        )

    def split(self, raw: DataFrame, store: Materializer) -> tuple[DataFrame, DataFrame]:
        """Split raw rows into duplicate candidates and rows whose key is known to be unique."""
        return split_duplicate_candidates(
            cast_columns_to_string(raw, self.dataset),
            self._conversions[self.key],
            store,
            self.dataset,
        )

    def complete(self, deduplicated: DataFrame) -> DataFrame:
        """Project assessed, deduplicated rows to the silver schema, adding the derived columns."""
        return _with_columns(
            deduplicated.selectExpr(*RAW_COLUMNS[self.dataset]), self.additions()
        )

    @cached_property
    def _conversions(self) -> dict[str, Column]:
        return {
            name: self.parsers.get(name, empty_to_null)(name)
            for name in RAW_COLUMNS[self.dataset]
        }


def _with_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    return df.withColumns(columns) if columns else df


STORE_SALES = CleansingSpec(
    dataset="store_sales",
    parsers={
        "quantity": parse_whole_number,
        "unit_price": parse_number,
        "discount_pct": parse_number,
        "total_amount": parse_number,
        "transaction_ts": parse_timestamp,
    },
    repairs=lambda: {
        "total_amount": F.coalesce(
            "total_amount",
            discounted_total(
                "quantity", "unit_price", "discount_pct", _RAW_COLUMN_TEMPLATE
            ),
        )
    },
    rules={
        "missing_key": "transaction_id IS NOT NULL",
        "quantity_not_positive": "quantity > 0 OR quantity IS NULL",
        "amount_invalid": "total_amount >= 0",
        "bad_timestamp": "transaction_ts IS NOT NULL",
        "orphan_store": f"store_id <> '{PLACEHOLDER_STORE}'",
    },
    survivor_columns=(
        "transaction_ts",
        "store_id",
        "product_id",
        "quantity",
        "unit_price",
        "discount_pct",
        "total_amount",
        "payment_method",
        "customer_id",
    ),
    additions=lambda: {
        "sale_date": to_utc_date("transaction_ts"),
        "channel": F.lit(IN_STORE),
    },
)

# Unlike in-store sales, online orders require a quantity, keep their source total and may have a null timestamp.
ONLINE_SALES = CleansingSpec(
    dataset="online_sales",
    parsers={
        "quantity": parse_whole_number,
        "unit_price": parse_number,
        "order_total": parse_number,
        "order_ts": parse_timestamp,
        "is_returned": parse_whole_number,
    },
    rules={
        "missing_key": "order_id IS NOT NULL",
        "missing_region": "trim(shipping_region) <> ''",
        "quantity_not_positive": "quantity > 0",
        "amount_invalid": "order_total >= 0",
        "orphan_product": f"product_id <> '{PLACEHOLDER_PRODUCT}'",
    },
    survivor_columns=(
        "order_ts",
        "product_id",
        "quantity",
        "unit_price",
        "shipping_region",
        "channel",
        "order_total",
        "customer_id",
        "is_returned",
    ),
    additions=lambda: {"sale_date": to_utc_date("order_ts")},
)

PRODUCT_CATALOG = CleansingSpec(
    dataset="product_catalog",
    parsers={
        "category": title_case,
        "unit_cost": parse_number,
        "unit_price": parse_number,
    },
    rules={"missing_price": "unit_price IS NOT NULL"},
    survivor_columns=RAW_COLUMNS["product_catalog"][1:],
)

STORE_MASTER = CleansingSpec(
    dataset="store_master",
    parsers={"region": trimmed},
    rules={},
    survivor_columns=RAW_COLUMNS["store_master"][1:],
)

CLEANSING_SPECS = {
    spec.dataset: spec
    for spec in (STORE_SALES, ONLINE_SALES, PRODUCT_CATALOG, STORE_MASTER)
}


def parse_rows(raw: DataFrame, spec: CleansingSpec) -> DataFrame:
    """Parse each raw row without applying repairs, and add a count of the fields that failed to parse."""
    schema_cols = RAW_COLUMNS[spec.dataset]
    with_raw_text = cast_columns_to_string(raw, spec.dataset).withColumn(
        "_text", F.struct(*spec.parsers)
    )
    parse_failures = [
        F.expr(f"if(_text.{name} <> '' AND {name} IS NULL, 1, 0)")
        for name in spec.parsers
    ]
    return spec.convert(with_raw_text).select(
        *schema_cols,
        *(value.alias(name) for name, value in spec.additions().items()),
        *(name for name in raw.columns if name not in schema_cols),
        sum(parse_failures).alias("unreadable_fields"),
    )


def is_valid_region(region_col: str) -> Column:
    """Check that a region is usable in reports: not null, blank, or the string ``NaN``."""
    return F.expr(f"(trim({region_col}) <> '' AND {region_col} <> 'NaN') IS TRUE")


def with_store_region(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Add ``region`` from the silver store master; null for unmatched stores."""
    return df.join(stores.select("store_id", "region"), "store_id", "left")


def with_product(df: DataFrame, catalog: DataFrame, *attributes: str) -> DataFrame:
    """Add ``attributes`` from the silver catalog; null for unmatched or missing product ids.

    There is no broadcast hint because the catalog grows with the business. Spark broadcasts it while it is
    under the session's broadcast threshold. Above that, both sides are shuffled and adaptive query execution
    splits the partitions skewed by best sellers across multiple tasks.
    """
    joined = df.join(catalog.select("product_id", *attributes), "product_id", "left")
    return joined.selectExpr(*df.columns, *attributes)


def unify_sales(
    store_sales: DataFrame,
    online_sales: DataFrame,
    stores: DataFrame,
    carrying: Sequence[str] = (),
) -> DataFrame:
    """Build the sales fact table: one row per channel and sale id, each with a valid region.

    In-store sales use the store's region and online orders use the shipping region. An order's storefront moves
    to ``sub_channel``. ``carrying`` lists additional columns to pass through from both inputs.
    """
    conformed_store = with_store_region(store_sales, stores).selectExpr(
        "transaction_id AS sale_id",
        "store_id",
        "product_id",
        "quantity",
        "unit_price",
        "total_amount",
        "sale_date",
        "channel",
        "CAST(NULL AS string) AS sub_channel",
        "customer_id",
        "region",
        *carrying,
    )
    conformed_online = online_sales.selectExpr(
        "order_id AS sale_id",
        "CAST(NULL AS string) AS store_id",
        "product_id",
        "quantity",
        "unit_price",
        "order_total AS total_amount",
        "sale_date",
        f"'{ONLINE}' AS channel",
        "channel AS sub_channel",
        "customer_id",
        "shipping_region AS region",
        *carrying,
    )
    return conformed_store.unionByName(conformed_online).filter(
        is_valid_region("region")
    )


def enrich_sales(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Enrich sales with the product name, categories, unit cost and exact line cost."""
    enriched = with_product(
        sales, catalog, "product_name", "category", "sub_category", "unit_cost"
    )
    return enriched.withColumn("line_cost", money_product("unit_cost", "quantity"))
