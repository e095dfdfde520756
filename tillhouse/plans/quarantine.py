"""Validate raw rows to produce the silver tables and a quarantine of rejected rows with their reasons."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.text import empty_to_null
from tillhouse.operators.dedupe import (
    Materializer,
    flag_duplicates_in_group,
    repartition_with_salting,
)
from tillhouse.operators.frames import count_table_rows, union_all
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.plans.silver import (
    CLEANSING_SPECS,
    STORE_MASTER,
    CleansingSpec,
    is_valid_region,
    with_store_region,
)
from tillhouse.schemas import DATASETS, SALES_DATASETS
from tillhouse.session import materialize, run_concurrently
from tillhouse.sources.raw import Tables, cast_columns_to_string

KEPT = "kept"

#: Maximum number of stores for which the region lookup is broadcast.
MAX_BROADCAST_STORES = 200_000

_RAW_PREFIX = "_raw_"


def _with_raw_columns(raw: DataFrame) -> DataFrame:
    return raw.selectExpr(
        "*", *(f"`{name}` AS `{_RAW_PREFIX}{name}`" for name in raw.columns)
    )


def _raw_record(raw: DataFrame) -> Column:
    raw_struct = F.struct(
        *(F.col(f"`{_RAW_PREFIX}{name}`").alias(name) for name in raw.columns)
    )
    return F.to_json(raw_struct, {"ignoreNullFields": "false"})


def _quarantine_rows(rejected: DataFrame, spec: CleansingSpec) -> DataFrame:
    dataset_col = F.lit(spec.dataset).alias("dataset")
    return rejected.select(
        dataset_col, F.col(spec.key).alias("record_key"), "reason", "raw_record"
    )


def store_regions(stores: DataFrame) -> DataFrame:
    """Return the id and region of each silver store, with a broadcast hint if small enough. Triggers a count."""
    return broadcast_if_small(stores.select("store_id", "region"), MAX_BROADCAST_STORES)


def _flag_missing_region(
    assessed: DataFrame, dataset: str, stores: DataFrame
) -> DataFrame:
    if dataset == "store_sales":
        return with_store_region(assessed, store_regions(stores)).withColumn(
            "_no_region", ~is_valid_region("region")
        )
    if dataset == "online_sales":
        return assessed.withColumn("_no_region", ~is_valid_region("shipping_region"))
    return assessed.withColumn("_no_region", F.lit(False))


def find_rule_violations(raw: DataFrame, spec: CleansingSpec) -> DataFrame:
    """Return quarantine records for row-level rule violations only."""
    invalid = spec.assess(_with_raw_columns(raw)).filter("reason IS NOT NULL")
    return _quarantine_rows(invalid.withColumn("raw_record", _raw_record(raw)), spec)


def validate_rows(
    raw: DataFrame,
    spec: CleansingSpec,
    stores: DataFrame,
    materializer: Materializer | None = None,
) -> DataFrame:
    """Return every raw row with typed values and its rejection ``reason``, using one shuffle and one parse.

    Raw strings are parsed after the shuffle so rejected rows keep their ``raw_record``. For a hot key, one row
    per input partition is marked ``undecided``. With a ``materializer``, duplicate keys are identified first
    and all other rows are validated without a shuffle.
    """
    raw = cast_columns_to_string(raw, spec.dataset)
    duplicate_candidates, unique_rows = (
        spec.split(raw, materializer) if materializer else (raw, None)
    )
    assessed = spec.assess(
        _with_raw_columns(
            repartition_with_salting(duplicate_candidates, empty_to_null(spec.key))
        )
    )
    flagged = flag_duplicates_in_group(
        assessed, spec.key, spec.valid_first_order, "_later"
    )
    if materializer:
        assessed_unique = spec.assess(_with_raw_columns(unique_rows)).selectExpr(
            "*", "false AS _hot", "false AS _later"
        )
        flagged = union_all([assessed_unique, flagged])
    reason = F.coalesce(
        "reason",
        F.when(F.col("_later"), "duplicate_key").when(
            F.col("_no_region"), "region_guard"
        ),
    )
    is_undecided = F.expr("_hot AND reason IS NULL AND NOT _later")
    return _flag_missing_region(flagged, spec.dataset, stores).select(
        spec.key,
        *spec.survivor_columns,
        reason.alias("reason"),
        is_undecided.alias("undecided"),
        F.when(reason.isNotNull() | is_undecided, _raw_record(raw)).alias("raw_record"),
    )


@dataclass(frozen=True)
class Outcomes:
    """Materialized :func:`validate_rows` output for one source, used for both its silver table and quarantine."""

    cleansing: CleansingSpec
    rows: DataFrame

    @classmethod
    def of(
        cls,
        raw: DataFrame,
        spec: CleansingSpec,
        stores: DataFrame,
        materializer: Materializer = materialize,
    ) -> "Outcomes":
        """Eagerly validate and materialize the rows, then flag duplicates among those marked ``undecided``."""
        validated = validate_rows(
            raw, spec, stores, materializer if spec.dataset in SALES_DATASETS else None
        )
        materialized = materializer(validated, f"{spec.dataset}-outcomes")
        row_number = F.row_number().over(
            Window.partitionBy(spec.key).orderBy(*spec.survivor_order, "raw_record")
        )
        reason = F.when(row_number > 1, "duplicate_key").otherwise(F.col("reason"))
        resolved = materialized.filter("undecided").withColumn("reason", reason)
        return cls(spec, materialized.filter("NOT undecided").union(resolved))

    def silver(self) -> DataFrame:
        """Return the same rows as :meth:`CleansingSpec.clean`. Only the fact table excludes sales with no region."""
        return self.cleansing.complete(
            self.rows.filter("reason IS NULL OR reason = 'region_guard'")
        )

    def rejected(self) -> DataFrame:
        """Return rows that violate a rule, discarded duplicates, and sales without a region."""
        return self.rows.filter("reason IS NOT NULL")

    def quarantined(self) -> DataFrame:
        """Return the rejected rows in the quarantine schema. ``raw_record`` holds the original row as JSON."""
        return _quarantine_rows(self.rejected(), self.cleansing)


def validate_all_sources(
    raw: Tables, materializer: Materializer = materialize
) -> dict[str, Outcomes]:
    """Validate all four sources concurrently and return their outcomes by dataset name."""
    stores = STORE_MASTER.clean(raw["store_master"])
    tasks = [
        partial(Outcomes.of, raw[name], spec, stores, materializer)
        for name, spec in CLEANSING_SPECS.items()
    ]
    return dict(zip(CLEANSING_SPECS, run_concurrently(stores.sparkSession, tasks)))


def build_quarantine(raw: Tables) -> DataFrame:
    """Build the quarantine table from the rejected rows of all four sources."""
    return union_all(
        outcomes.quarantined() for outcomes in validate_all_sources(raw).values()
    )


def count_outcomes(raw: Tables, quarantined: DataFrame) -> DataFrame:
    """Count kept rows and rejected rows by reason for each source, with their share of its raw rows."""
    rejected_counts = quarantined.groupBy(
        "dataset", F.col("reason").alias("outcome")
    ).agg(F.count("*").alias("rejected"))
    source_counts = count_table_rows(
        {name: raw[name] for name in DATASETS}, "dataset", "size"
    )
    dataset_window = Window.partitionBy("dataset")
    raw_count = F.sum("size").over(dataset_window)
    kept_count = raw_count - F.coalesce(
        F.sum("rejected").over(dataset_window), F.lit(0)
    )
    return (
        union_all([rejected_counts, source_counts.withColumn("outcome", F.lit(KEPT))])
        .select(
            "dataset",
            "outcome",
            F.coalesce("rejected", kept_count).alias("row_count"),
            raw_count.alias("raw_rows"),
        )
        .filter("row_count > 0")
        .withColumn("share", F.col("row_count") / F.col("raw_rows"))
    )
