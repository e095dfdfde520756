"""Acceptance checks for a full rebuild, based on data volume, coverage and the sales quarantine rate."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import safe_ratio
from tillhouse.operators.frames import explode_records, combine_summaries
from tillhouse.sources.raw import Tables


@dataclass(frozen=True)
class Expectations:
    """Acceptance thresholds for a rebuild: minimum counts and an exclusive upper bound on the quarantine rate."""

    source_datasets: int = 4
    raw_sales_records: int = 500_000
    master_regions: int = 10
    catalog_categories: int = 3
    regions_covered: int = 10
    quarantine_rate: float = 0.05


def acceptance_checks(
    raw: Tables, sales: DataFrame, expectations: Expectations = Expectations()
) -> DataFrame:
    """Return one row per expectation, with the observed value and whether the check passed."""
    region_counts = sales.groupBy("region").count()
    metrics = combine_summaries(
        raw["store_sales"].selectExpr("count(*) AS till_lines"),
        raw["online_sales"].selectExpr("count(*) AS orders"),
        raw["store_master"].selectExpr(
            "count(*) AS stores",
            "count(DISTINCT coalesce(region, '')) AS master_regions",
        ),
        raw["product_catalog"].selectExpr(
            "count(*) AS products",
            "count(DISTINCT nullif(category, '')) AS catalog_categories",
        ),
        region_counts.selectExpr(
            "count(*) AS regions_covered", "coalesce(sum(count), 0) AS clean_sales"
        ),
    ).withColumns(
        {
            "source_datasets": F.expr(
                "sign(till_lines) + sign(orders) + sign(stores) + sign(products)"
            ),
            "raw_sales_records": F.expr("till_lines + orders"),
            "quarantine_rate": safe_ratio(
                F.expr("till_lines + orders - clean_sales"),
                F.expr("till_lines + orders"),
            ),
        }
    )
    checks = [
        {
            "check_name": name,
            "observed": F.col(name).cast("double"),
            "passed": (
                F.col(name) < threshold
                if name == "quarantine_rate"
                else F.col(name) >= threshold
            ),
        }
        for name, threshold in asdict(expectations).items()
    ]
    return metrics.select(explode_records(checks))
