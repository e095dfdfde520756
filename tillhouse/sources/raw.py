"""Access to the directory of raw tables and source files that jobs and queries read from."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import RAW_COLUMNS, SOURCE_SCHEMAS
from tillhouse.sources import files
from tillhouse.sources.csv_files import read_csv

Tables = Mapping[str, DataFrame]


class SourceTables(dict):
    """The tables under ``root``, keyed by name and loaded lazily from ``<name>.parquet`` or ``<name>.csv``.

    By default the schema comes from the files, so that checks can detect missing columns. With ``declared``,
    Parquet is read with the declared schema instead, which avoids one schema inference job per table.
    """

    def __init__(self, spark: SparkSession, root: str, declared: bool = False):
        super().__init__()
        self.spark = spark
        self.root = root
        self.declared = declared

    def parquet_path(self, name: str) -> str:
        """Return the path of a table's Parquet file or directory, which may not exist."""
        return f"{self.root}/{name}.parquet"

    def __missing__(self, name: str) -> DataFrame:
        parquet_path = self.parquet_path(name)
        csv_path = f"{self.root}/{name}.csv"
        if files.exists(self.spark, parquet_path):
            reader = (
                self.spark.read.schema(SOURCE_SCHEMAS[name])
                if self.declared
                else self.spark.read
            )
            self[name] = reader.parquet(parquet_path)
        elif files.exists(self.spark, csv_path):
            self[name] = read_csv(self.spark, csv_path)
        else:
            raise FileNotFoundError(f"Found neither {parquet_path} nor {csv_path}.")
        return self[name]


def cast_columns_to_string(raw_df: DataFrame, dataset: str) -> DataFrame:
    """Cast the dataset's expected columns to string, adding any missing ones as nulls."""
    dtypes = dict(raw_df.dtypes)
    expected_columns = RAW_COLUMNS[dataset]
    if all(dtypes.get(name) == "string" for name in expected_columns):
        return raw_df
    cast_exprs = [
        f"CAST({name if name in dtypes else 'NULL'} AS string) AS {name}"
        for name in expected_columns
    ]
    return raw_df.selectExpr(
        *cast_exprs,
        *(f"`{name}`" for name in dtypes if name.lower() not in expected_columns),
    )
