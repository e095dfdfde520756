"""Schema drift detection: type inference per load and header validation for POS exports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import parse_integer, parse_iso_timestamp, parse_double
from tillhouse.operators.frames import union_all
from tillhouse.quality.checks import (
    ColumnTypes,
    RequiredColumns,
    failure_rate_pct,
    check_status,
)
from tillhouse.schemas import RAW_COLUMNS
from tillhouse.sources.csv_exports import CsvExport
from tillhouse.sources.raw import Tables, cast_columns_to_string

# Inferable types, narrowest first, each mapped to its bit in a value's compatible-type mask.
_TYPE_BITS = {
    name: 1 << i
    for i, name in enumerate(("int", "bigint", "double", "date", "timestamp"))
}
_DATE_LENGTH = len("yyyy-MM-dd")


def _compatible_type_mask(column: str) -> Column:
    def mask(*dtypes: str) -> int:
        return sum(_TYPE_BITS[dtype] for dtype in dtypes)

    text = F.col(column)
    parsed_integer = parse_integer(column)
    time_mask = F.when(
        F.octet_length(text) == _DATE_LENGTH, mask("date", "timestamp")
    ).otherwise(mask("timestamp"))
    integer_mask = F.when(text.try_cast("int").isNull(), mask("bigint")).otherwise(
        mask("int", "bigint")
    )
    return (
        F.when(text == "NaN", mask("double"))
        # Every other parseable value starts with a space, sign, decimal point or digit, which all sort before ":".
        .when(text >= ":", mask())
        .when(
            (F.octet_length(text) >= _DATE_LENGTH)
            & parse_iso_timestamp(column).isNotNull(),
            time_mask,
        )
        .when(
            ~text.contains(".") & parsed_integer.isNotNull(),
            integer_mask + mask("double"),
        )
        .when(parse_double(column).isNotNull(), mask("double"))
        .otherwise(mask())
    )


def _infer_dataset_types(raw: DataFrame, dataset: str, columns: list[str]) -> DataFrame:
    load_date_sql = (
        "load_date" if "load_date" in raw.columns else "CAST(NULL AS date) AS load_date"
    )
    string_df = cast_columns_to_string(raw, dataset).selectExpr(load_date_sql, *columns)
    unpivoted_df = string_df.unpivot("load_date", columns, "column_name", "text")
    type_masks_df = unpivoted_df.groupBy("load_date", "column_name").agg(
        F.bit_and(F.when(F.col("text") != "", _compatible_type_mask("text"))).alias(
            "fits"
        ),
        F.expr("count_if(text <> '') AS value_count"),
    )
    when_clauses = " ".join(
        f"WHEN fits & {bit} > 0 THEN '{name}'" for name, bit in _TYPE_BITS.items()
    )
    return type_masks_df.selectExpr(
        f"'{dataset}' AS dataset",
        "load_date",
        "column_name",
        f"CASE {when_clauses} ELSE 'string' END AS inferred_type",
        "value_count",
    )


def infer_column_types(raw: Tables, datasets: tuple[str, ...]) -> DataFrame:
    """Infer the narrowest type compatible with all non-empty values, per dataset, load and column."""
    return union_all(
        _infer_dataset_types(raw[name], name, list(RAW_COLUMNS[name]))
        for name in datasets
    )


def check_type_conformance(
    raw: Tables, datasets: tuple[str, ...], check: ColumnTypes
) -> DataFrame:
    """Compare inferred and expected types, returning one check log row per dataset and load."""
    inferred_df = union_all(
        _infer_dataset_types(
            raw[name],
            name,
            [column for column in RAW_COLUMNS[name] if column in check.expected],
        )
        for name in datasets
    )
    pivoted_df = inferred_df.groupBy("load_date", "dataset").agg(
        *(
            F.expr(
                f"max(if(column_name = '{column}', inferred_type, NULL)) AS {column}"
            )
            for column in check.expected
        )
    )
    mismatches = [
        F.expr(
            f"if({column} <> '{dtype}', format_string('{check.MISMATCH}', '{column}', '{dtype}', {column}), NULL)"
        )
        for column, dtype in check.expected.items()
    ]
    checked = f"{len(check.expected)}L"
    failed = "bigint(size(mismatches))"
    return pivoted_df.withColumn(
        "mismatches", F.array_compact(F.array(*mismatches))
    ).select(
        "load_date",
        F.lit(check.name).alias("check_name"),
        "dataset",
        check_status(checked, failed, check.fails_from_pct).alias("status"),
        F.expr(checked).alias("records_checked"),
        F.expr(failed).alias("records_failed"),
        failure_rate_pct(checked, failed).alias("failure_rate_pct"),
        F.expr(
            f"if({failed} = 0, '{check.CONFORMING}', array_join(mismatches, '; '))"
        ).alias("details"),
    )


def check_header_conformance(
    files_df: DataFrame, export: CsvExport, check: RequiredColumns
) -> DataFrame:
    """Report the required columns missing from each export file's header. If it is malformed, all are missing."""
    required = F.lit(list(check.columns))
    checked = f"{len(check.columns)}L"
    failed = "bigint(size(missing))"
    headers_df = export.headers(files_df).withColumn(
        "missing", F.coalesce(F.array_except(required, "header"), required)
    )
    return headers_df.select(
        "file_id",
        "load_date",
        "file_path",
        check_status(checked, failed, check.fails_from_pct).alias("status"),
        F.expr(checked).alias("records_checked"),
        F.expr(failed).alias("records_failed"),
        F.array_join("missing", ",").alias("missing_columns"),
    )
