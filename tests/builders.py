"""Builders for small raw test tables. Each row builder returns a valid row, with arguments overriding its defaults."""

import json
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.schemas import RAW_COLUMNS, SOURCE_SCHEMAS

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
WEDNESDAY = date(2025, 3, 5)


def till_line(transaction_id: str | None, **changes) -> dict:
    return {
        "transaction_id": transaction_id,
        "store_id": "S1",
        "product_id": "P1",
        "quantity": "2",
        "unit_price": "5.00",
        "discount_pct": "0",
        "total_amount": "10.00",
        "payment_method": "Card",
        "transaction_ts": "2025-03-01 10:00:00",
        "customer_id": "C1",
        "load_date": MONDAY,
    } | changes


def order(order_id: str | None, **changes) -> dict:
    return {
        "order_id": order_id,
        "product_id": "P1",
        "quantity": "1",
        "unit_price": "5.00",
        "shipping_region": "North",
        "channel": "App",
        "order_total": "5.00",
        "order_ts": "2025-03-01 11:30:00",
        "customer_id": "C1",
        "is_returned": "0",
        "load_date": MONDAY,
    } | changes


def product(product_id: str | None, **changes) -> dict:
    return {
        "product_id": product_id,
        "product_name": "Kettle",
        "category": "Home",
        "sub_category": "Kitchen",
        "unit_cost": "3.00",
        "unit_price": "5.00",
        "supplier": "Brightware",
        "launch_date": "2020-01-01",
    } | changes


def store(store_id: str | None, **changes) -> dict:
    return {
        "store_id": store_id,
        "store_name": "High Street",
        "region": "North",
        "country": "Utopia",
        "store_type": "Mall",
        "opened_date": "2015-06-01",
    } | changes


def export_file(
    file_id: int, file_path: str, content: str | None, load_date: date = MONDAY
) -> dict:
    return {
        "file_id": file_id,
        "load_date": load_date,
        "file_path": file_path,
        "content": content,
    }


def page(page_id: int, body: str | None, load_date: date = MONDAY) -> dict:
    return {"page_id": page_id, "load_date": load_date, "body": body}


def build_source_load(
    load_date: date,
    till_lines: Sequence[dict] = (),
    orders: Sequence[dict] = (),
    products: Sequence[dict] = (product("P1"),),
    stores: Sequence[dict] = (store("S1"),),
) -> dict[str, list[dict]]:
    """Build one load of all four sources, with one export file or API page per non-empty source."""
    load_id = load_date.toordinal()

    def build_csv_export(dataset: str, folder: str, rows: Sequence[dict]) -> list[dict]:
        lines = [
            RAW_COLUMNS[dataset],
            *([row[name] or "" for name in RAW_COLUMNS[dataset]] for row in rows),
        ]
        content = "".join(",".join(line) + "\n" for line in lines)
        return (
            [
                export_file(
                    load_id, f"exports/{folder}/{dataset}.csv", content, load_date
                )
            ]
            if rows
            else []
        )

    return {
        "pos_export_files": build_csv_export("store_sales", "pos", till_lines),
        "order_api_pages": (
            [page(load_id, json.dumps({"orders": orders}, default=str), load_date)]
            if orders
            else []
        ),
        "catalog_export_files": build_csv_export("product_catalog", "erp", products),
        "store_export_files": build_csv_export("store_master", "erp", stores),
    }


def merge_table_rows(*loads: Mapping[str, Sequence[dict]]) -> dict[str, list[dict]]:
    """Concatenate the rows of several loads by table name."""
    return {
        name: [row for load in loads for row in load.get(name, ())]
        for name in set().union(*loads)
    }


@cache
def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), _arrow_schema(SOURCE_SCHEMAS[table_name]))


def _all_tables(rows: Mapping[str, Sequence[dict]]) -> dict[str, pa.Table]:
    rows_by_table = {
        "product_catalog": [product("P1")],
        "store_master": [store("S1")],
        **rows,
    }
    return {
        name: _arrow_table(name, rows_by_table.get(name, ())) for name in SOURCE_SCHEMAS
    }


def tables(spark: SparkSession, **rows: Sequence[dict]) -> dict[str, DataFrame]:
    """Create a DataFrame for each source table. Omitted tables are empty, apart from a default product and store."""
    return {
        name: spark.createDataFrame(table) for name, table in _all_tables(rows).items()
    }


def write_tables(folder: Path, **rows: Sequence[dict]) -> str:
    """Write the same data as :func:`tables` to Parquet files in ``folder`` and return its path."""
    folder.mkdir(exist_ok=True)
    for name, table in _all_tables(rows).items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def append_parquet_file(folder: Path, table_name: str, rows: Sequence[dict]) -> None:
    """Add a Parquet file to ``folder/table_name`` with a modification time one second after the previous file's."""
    (folder / table_name).mkdir(parents=True, exist_ok=True)
    file_number = len(os.listdir(folder / table_name)) + 1
    path = folder / table_name / f"{file_number}.parquet"
    pq.write_table(_arrow_table(table_name, rows), path)
    os.utime(path, (file_number, file_number))


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    arrow_schema = _arrow_schema(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )
