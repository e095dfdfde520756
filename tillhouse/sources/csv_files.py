"""Read CSV files with headers using an all-string, explicit or inferred schema, and write fully quoted CSV."""

from pyspark.sql import DataFrame, SparkSession

# Escape quotes by doubling them and allow newlines in quoted fields so that any string round-trips.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable and are each read by a single task, so cap their size.
_ROWS_PER_FILE = 1_000_000


def read_csv(
    spark: SparkSession, path: str, infer_types: bool = False, **options
) -> DataFrame:
    """Read CSV files with headers from a path or glob. Columns are strings unless ``infer_types`` is set.

    Schema inference requires an extra pass over the files. ``options`` are passed to Spark's reader;
    ``multiLine=True`` allows newlines in values but limits parallelism to one task per file.
    """
    return spark.read.options(
        **{**_CSV_OPTIONS, "inferSchema": infer_types, **options}
    ).csv(path)


def write_quoted_csv(
    df: DataFrame, folder: str, mode: str = "errorifexists", extension: str = "csv"
) -> None:
    """Write CSV with every value quoted. Nulls are written as empty strings."""
    writer = df.write.options(
        **_CSV_OPTIONS, quoteAll=True, lineSep="\n", extension=extension
    )
    writer.option("maxRecordsPerFile", _ROWS_PER_FILE).csv(folder, mode=mode)


def read_quoted_csv(spark: SparkSession, folders: list[str], schema: str) -> DataFrame:
    """Read the output of :func:`write_quoted_csv` with an explicit schema. Empty strings are read as null."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, lineSep="\n")
        .csv(folders)
    )
