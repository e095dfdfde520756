"""Declarative data quality checks for any table, evaluated together in a single Spark query.

>>> suite = [RequiredColumns(["id", "shop"]), NotNull(["id"]), ForeignKey("shop", "shops"), UniqueKey(["id"])]
>>> run_checks({"orders": orders, "shops": shops}, {"orders": suite})
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import parse_double
from tillhouse.functions.text import empty_to_null, is_blank
from tillhouse.operators.frames import explode_records, union_all
from tillhouse.operators.joins import build_key_filter, split_by_filter
from tillhouse.sources.raw import Tables

PASSED = "PASSED"
WARNING = "WARNING"
FAILED = "FAILED"

#: Missing values and orphan keys only produce a warning below this percentage of rows.
FAILURE_THRESHOLD_PCT = 2


def check_status(
    checked: str, failed: str, threshold_pct: float | str | None = FAILURE_THRESHOLD_PCT
) -> Column:
    """Return PASSED if nothing failed, FAILED at or above the threshold (None disables it), otherwise WARNING."""
    threshold_sql = "NULL" if threshold_pct is None else threshold_pct
    return F.expr(f"""CASE WHEN {failed} = 0 THEN '{PASSED}'
            WHEN ({failed}) * 100 >= {checked} * {threshold_sql} THEN '{FAILED}'
            ELSE '{WARNING}' END""")


def failure_rate_pct(checked: str, failed: str) -> Column:
    """Return the failure percentage, rounded half up to four decimals by integer math; 0 if nothing was checked."""
    return F.expr(
        f"if({checked} = 0, 0, ({failed} * 2000000BD + {checked}) div (2 * {checked})) / 10000"
    )


def _column_or_null_sql(df: DataFrame, column: str) -> str:
    """Return the quoted column name, or SQL NULL if it is missing, so checks report it instead of raising."""
    return f"`{column}`" if column in df.columns else "CAST(NULL AS string)"


def _is_string_column(df: DataFrame, column: str) -> bool:
    return dict(df.dtypes).get(column, "string") == "string"


def _normalize_key(df: DataFrame, column: str) -> Column:
    return (
        empty_to_null(_column_or_null_sql(df, column))
        if _is_string_column(df, column)
        else F.expr(_column_or_null_sql(df, column))
    )


class Check(ABC):
    """Base class for all checks. Subclass ``SchemaCheck``, ``RowCheck`` or ``KeyCheck`` to add your own."""

    name: str
    #: Failure percentage at or above which the status is FAILED; None for a check that only warns.
    fails_from_pct: float | None = None

    @abstractmethod
    def details(self, df: DataFrame) -> str:
        """Return a log message describing what was checked or found."""


class SchemaCheck(Check):
    """A check that validates a table's schema without reading any rows."""

    @abstractmethod
    def counts(self, df: DataFrame) -> tuple[int, int]:
        """Return the number of columns checked and the number that failed."""


class RowCheck(Check):
    """A check that validates each row independently. All of a table's row checks share one scan."""

    @abstractmethod
    def is_broken(self, df: DataFrame) -> Column:
        """Return a predicate that is true for rows that fail the check."""


class KeyCheck(Check):
    """A check that compares rows by key. Rows are pre-aggregated per key to avoid skew from hot keys."""

    @abstractmethod
    def failures(self, df: DataFrame, tables: Tables, by: Sequence[str]) -> DataFrame:
        """Return rows with the ``by`` columns and a ``failed`` count for the caller to sum."""


@dataclass(frozen=True)
class RequiredColumns(SchemaCheck):
    """Check that all of the given columns are present."""

    columns: Sequence[str]
    name: str = "required_columns_present"
    fails_from_pct: float | None = 0

    def _missing(self, df: DataFrame) -> list[str]:
        return [column for column in self.columns if column not in df.columns]

    def counts(self, df):
        return len(self.columns), len(self._missing(df))

    def details(self, df):
        missing = self._missing(df)
        return (
            f"Lacks {', '.join(missing)}"
            if missing
            else f"Has {', '.join(self.columns)}"
        )


@dataclass(frozen=True)
class ColumnTypes(SchemaCheck):
    """Check that columns have the expected Spark types. Missing columns pass."""

    expected: Mapping[str, str]
    name: str = "column_type_conformance"
    fails_from_pct: float | None = None

    # Downstream log consumers match on the exact text of these messages.
    CONFORMING = "All types conform"
    MISMATCH = "%s: expected %s, got %s"

    def _mismatches(self, df: DataFrame) -> list[str]:
        actual_types = dict(df.dtypes)
        mismatched = {
            name: dtype
            for name, dtype in self.expected.items()
            if actual_types.get(name, dtype) != dtype
        }
        return [
            self.MISMATCH % (name, dtype, actual_types[name])
            for name, dtype in mismatched.items()
        ]

    def counts(self, df):
        return len(self.expected), len(self._mismatches(df))

    def details(self, df):
        return "; ".join(self._mismatches(df)) or self.CONFORMING


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Check that none of the given columns is null, empty or only spaces."""

    columns: Sequence[str]
    name: str = "not_null_mandatory_fields"
    fails_from_pct: float | None = FAILURE_THRESHOLD_PCT

    def is_broken(self, df):
        return reduce(
            or_,
            (is_blank(_column_or_null_sql(df, column)) for column in self.columns),
            F.lit(False),
        )

    def details(self, df):
        return f"Rows without a value in any of {', '.join(self.columns)}"


@dataclass(frozen=True)
class NonNegative(RowCheck):
    """Check that none of the given columns is negative or NaN. Nulls and other unparseable strings pass."""

    columns: Sequence[str]
    name: str = "non_negative_values"
    fails_from_pct: float | None = None

    def is_broken(self, df):
        def is_negative_or_nan(column: str) -> Column:
            value = _column_or_null_sql(df, column)
            if _is_string_column(df, column):
                return F.expr(f"{value} = 'NaN'") | (
                    F.expr(f"contains({value}, '-')") & (parse_double(value) < 0)
                )
            return F.expr(f"{value} < 0 OR isnan({value})")

        return reduce(or_, map(is_negative_or_nan, self.columns), F.lit(False))

    def details(self, df):
        return f"Rows with a negative number or NaN in any of {', '.join(self.columns)}"


@dataclass(frozen=True)
class ForeignKey(KeyCheck):
    """Check that every ``column`` value has an exact match in the master table. Null and empty values always fail."""

    column: str
    master: str
    #: Defaults to the name of ``column``.
    master_column: str | None = None
    fails_from_pct: float | None = FAILURE_THRESHOLD_PCT

    @property
    def name(self) -> str:
        return f"referential_integrity_{self.column}"

    def known_keys(self, tables: Tables) -> DataFrame:
        """Return the master table's distinct keys as ``key_value``."""
        master_df = tables[self.master]
        return master_df.select(
            _normalize_key(master_df, self.master_column or self.column).alias(
                "key_value"
            )
        ).distinct()

    def compares_text(self, df: DataFrame, tables: Tables) -> bool:
        """Return whether the join key is a string column in both tables."""
        return _is_string_column(df, self.column) and _is_string_column(
            tables[self.master], self.master_column or self.column
        )

    def orphans(
        self, df: DataFrame, tables: Tables, by: Sequence[str], *aggregates: Column
    ) -> DataFrame:
        """Compute ``aggregates`` for each ``key_value`` missing from the master table."""
        per_key_df = df.groupBy(
            *by, _normalize_key(df, self.column).alias("key_value")
        ).agg(*aggregates)
        return per_key_df.join(self.known_keys(tables), "key_value", "left_anti")

    def failures(self, df, tables, by):
        return self.orphans(df, tables, by, F.count("*").alias("failed"))

    def details(self, df):
        return f"Rows whose {self.column} is not listed in {self.master}"


@dataclass(frozen=True)
class UniqueKey(KeyCheck):
    """Check that the columns form a unique key. Each row after a key's first fails; null and empty are equal."""

    columns: Sequence[str]
    name: str = "duplicate_primary_key"
    fails_from_pct: float | None = None

    def failures(self, df, tables, by):
        key_columns = [
            _normalize_key(df, column).alias(f"_key_{i}")
            for i, column in enumerate(self.columns)
        ]
        return df.groupBy(*by, *key_columns).agg(F.expr("count(*) - 1 AS failed"))

    def details(self, df):
        return f"Rows that repeat an earlier {', '.join(self.columns)}"


Suites = Mapping[str, Sequence[Check]]


def run_checks(tables: Tables, suites: Suites, by: Sequence[str] = ()) -> DataFrame:
    """Build the check log, with one row per dataset and check in ``suites``. The log is evaluated lazily.

    With ``by`` (e.g. the load date), every check is evaluated separately for each group found in any of the
    datasets. Master tables are always used in full, regardless of grouping.
    """
    count_dfs, entries = [], []
    for i, (dataset, checks) in enumerate(suites.items()):
        df = tables[dataset]
        row_count_column = f"rows_{i}"
        row_aggregates = [F.count("*").alias(row_count_column)]
        string_foreign_keys = {}
        for check in checks:
            checked = row_count_column
            failed = f"failed_{len(entries)}"
            if isinstance(check, SchemaCheck):
                checked, failed = check.counts(df)
            elif isinstance(check, RowCheck):
                row_aggregates.append(F.count_if(check.is_broken(df)).alias(failed))
            elif type(check) is ForeignKey and check.compares_text(df, tables):
                string_foreign_keys[failed] = check
            else:
                count_dfs.append(
                    check.failures(df, tables, by)
                    .groupBy(*by)
                    .agg(F.sum("failed").alias(failed))
                )
            entries.append(_log_entry(check, dataset, df, checked, failed))
        count_dfs.append(df.groupBy(*by).agg(*row_aggregates))
        if string_foreign_keys:
            count_dfs.append(_count_orphans(df, string_foreign_keys, tables, by))
    per_group_df = (
        union_all(count_dfs).groupBy(*by).agg(F.array(*entries).alias("entries"))
    )
    return per_group_df.select(*by, F.inline("entries")).select(
        *by,
        "check_name",
        "dataset",
        check_status("records_checked", "records_failed", "fails_from_pct").alias(
            "status"
        ),
        "records_checked",
        "records_failed",
        failure_rate_pct("records_checked", "records_failed").alias("failure_rate_pct"),
        "details",
    )


def _count_orphans(
    df: DataFrame, checks: Mapping[str, ForeignKey], tables: Tables, by: Sequence[str]
) -> DataFrame:
    """Count orphan rows for several string foreign keys in one scan and one shuffle, with one column per check.

    With ``by``, the cardinality of (group, key) approaches the row count. An extra scan therefore first finds
    the keys missing from the master tables, and only those are aggregated.
    """
    keys = explode_records(
        {"_check": name, "key_value": _normalize_key(df, check.column)}
        for name, check in checks.items()
    )
    master_keys_df = union_all(
        check.known_keys(tables).withColumn("_check", F.lit(name))
        for name, check in checks.items()
    )
    source_keys_df = df.select(*by, keys)
    join_keys = ["_check", "key_value"]
    if by:
        unmatched_df = (
            source_keys_df.select(join_keys)
            .distinct()
            .join(master_keys_df, join_keys, "left_anti")
        )
        source_keys_df, _ = split_by_filter(
            source_keys_df, build_key_filter(unmatched_df, join_keys), join_keys
        )
    orphans_df = (
        source_keys_df.groupBy(*by, *join_keys)
        .agg(F.count("*").alias("failed"))
        .join(master_keys_df, join_keys, "left_anti")
    )
    return orphans_df.groupBy(*by).agg(
        *(F.expr(f"sum(if(_check = '{name}', failed, 0)) AS {name}") for name in checks)
    )


def _log_entry(
    check: Check, dataset: str, df: DataFrame, checked: int | str, failed: int | str
) -> Column:
    def total(count: int | str) -> Column:
        return F.expr(
            f"{count}L" if isinstance(count, int) else f"coalesce(sum({count}), 0)"
        )

    return F.struct(
        F.lit(check.name).alias("check_name"),
        F.lit(dataset).alias("dataset"),
        total(checked).alias("records_checked"),
        total(failed).alias("records_failed"),
        F.lit(check.fails_from_pct).cast("decimal(9, 6)").alias("fails_from_pct"),
        F.lit(check.details(df)).alias("details"),
    )
