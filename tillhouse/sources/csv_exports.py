"""Parse CSV exports from the POS and master data systems. Each input row holds one source file.

Spark's CSV reader is unsuitable here: it maps columns by position even though each file has its own header,
and it leniently parses lines with malformed quoting that must be rejected. Lines and fields are therefore
split with Spark's string functions.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.schemas import RAW_COLUMNS

_BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class CsvDialect:
    """CSV quoting rules. A field must either be fully quoted or contain no double quotes.

    All quantifiers are possessive, so matching takes linear time and constant stack space for any field length.
    """

    #: Regex matching a single quoted field.
    quoted_field: str
    #: Regex matching an escape sequence in a quoted field. Group 1 captures the escaped character.
    escape: str

    def is_well_formed(self, line: str) -> str:
        """Return a SQL predicate that checks whether a line contains only valid fields."""
        field_pattern = rf'(?:{self.quoted_field}|[^",]*+)'
        return rf"""(NOT contains({line}, '"') OR {line} RLIKE r'(?s)\A{field_pattern}(?:,{field_pattern})*+\z')"""

    def fields(self, line: str) -> str:
        """Return a SQL expression that splits a well-formed line into fields, preserving quotes."""
        quote_aware_split = rf"""regexp_extract_all({line} || ',', r'(?s)({self.quoted_field}|[^",]*+),', 1)"""
        return f"""if(contains({line}, '"'), {quote_aware_split}, split({line}, ','))"""

    def value(self, field: str) -> str:
        """Return a SQL expression that unquotes and unescapes a field. Empty fields become null."""
        unquoted = f"substr({field}, 2, length({field}) - 2)"
        return f"""CASE
            WHEN {field} IN ('', '""') THEN NULL
            WHEN startswith({field}, '"') THEN regexp_replace({unquoted}, r'(?s){self.escape}', '$1')
            ELSE {field} END"""


BACKSLASH_ESCAPES = CsvDialect(
    quoted_field=r'"[^"\\]*+(?:\\.[^"\\]*+)*+"', escape=r"\\(.)"
)
DOUBLED_QUOTES = CsvDialect(quoted_field=r'"[^"]*+(?:""[^"]*+)*+"', escape=r'"(")')


@dataclass(frozen=True)
class CsvExport:
    """CSV parser for one source. Methods expect columns ``file_id``, ``load_date``, ``file_path`` and ``content``."""

    dataset: str
    #: Name of the table containing the source files.
    deliveries: str
    #: Regex matched against the full file path. Non-matching files are ignored.
    path_pattern: str
    quoting: CsvDialect
    id_column = "file_id"
    reject_schema = "file_id bigint, load_date date, file_path string, data_line int, line string, reason string"

    def own_files(self, files: DataFrame) -> DataFrame:
        """Filter to the files whose path matches ``path_pattern``."""
        return files.filter(F.col("file_path").rlike(rf"(?s)\A{self.path_pattern}\z"))

    def headers(self, files: DataFrame) -> DataFrame:
        """Split each matching file into non-empty ``lines`` and parse the first as its header.

        ``header`` is null if that line is missing or malformed.
        """
        text = f"if(startswith(content, '{_BYTE_ORDER_MARK}'), substr(content, 2), content)"
        lines = rf"array_remove(split(replace({text}, '\r\n', '\n'), '\n'), '')"
        header_line = "get(lines, 0)"
        column_names = f"transform({self.quoting.fields(header_line)}, field -> {self.quoting.value('field')})"
        return (
            self.own_files(files)
            .selectExpr("file_id", "load_date", "file_path", f"{lines} AS lines")
            .selectExpr(
                "*",
                f"if({self.quoting.is_well_formed(header_line)}, {column_names}, NULL) AS header",
            )
        )

    def rows(self, files: DataFrame) -> DataFrame:
        """Parse each valid data line into string columns, mapped by header name. Missing columns are null."""
        columns = RAW_COLUMNS[self.dataset]
        lineage_cols = ("file_id", "load_date")
        return (
            self._data_lines(files)
            .filter("reason IS NULL")
            .select(*lineage_cols, "places", "line")
            # File sizes are heavily skewed. Rebalancing spreads a large file across many tasks and
            # coalesces thousands of small ones into a few output files.
            .hint("rebalance")
            .selectExpr(
                *lineage_cols, "places", f"{self.quoting.fields('line')} AS fields"
            )
            .selectExpr(
                *lineage_cols,
                *(
                    f"get(fields, places[{i}]) AS {name}"
                    for i, name in enumerate(columns)
                ),
            )
            .selectExpr(
                *lineage_cols,
                *(f"{self.quoting.value(name)} AS {name}" for name in columns),
            )
        )

    def rejects(self, files: DataFrame) -> DataFrame:
        """Return data lines rejected for malformed quoting in either the line or the file's header."""
        return self._data_lines(files).filter("reason IS NOT NULL").drop("places")

    def _data_lines(self, files: DataFrame) -> DataFrame:
        column_indices = ", ".join(
            f"int(array_position(header, '{name}')) - 1"
            for name in RAW_COLUMNS[self.dataset]
        )
        reject_reason = f"""CASE WHEN places IS NULL THEN 'broken_header'
            WHEN NOT {self.quoting.is_well_formed("line")} THEN 'broken_quotes' END"""
        return (
            self.headers(files)
            .selectExpr(
                "*", f"if(header IS NULL, NULL, array({column_indices})) AS places"
            )
            .selectExpr(
                "file_id",
                "load_date",
                "file_path",
                "places",
                "posexplode_outer(lines) AS (data_line, line)",
            )
            .filter("data_line > 0")
            .selectExpr("*", f"{reject_reason} AS reason")
        )


POS_EXPORTS = CsvExport(
    "store_sales",
    "pos_export_files",
    r"exports/pos/(?:.*/)?store_sales[^/]*\.csv",
    BACKSLASH_ESCAPES,
)
CATALOG_EXPORTS = CsvExport(
    "product_catalog",
    "catalog_export_files",
    r"(?:.*/)?product_catalog\.csv",
    DOUBLED_QUOTES,
)
STORE_EXPORTS = CsvExport(
    "store_master", "store_export_files", r"(?:.*/)?store_master\.csv", DOUBLED_QUOTES
)
