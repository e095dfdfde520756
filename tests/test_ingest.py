"""Tests for ingesting source files and API pages into bronze. Malformed lines and response bodies are synthetic."""

import csv
import io
import json

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.builders import MONDAY, export_file, create_df, page, tables
from tests.compare import values
from tillhouse.sources.csv_exports import CATALOG_EXPORTS, POS_EXPORTS
from tillhouse.sources.csv_files import read_csv, write_quoted_csv

POS_FILE = "exports/pos/hub/store_sales_1.csv"

fast_settings = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def create_pos_files_df(spark, *contents, load_date=MONDAY):
    files = [
        export_file(index, POS_FILE, content, load_date)
        for index, content in enumerate(contents)
    ]
    return tables(spark, pos_export_files=files)["pos_export_files"]


def pages(spark, *bodies):
    return tables(
        spark, order_api_pages=[page(index, body) for index, body in enumerate(bodies)]
    )["order_api_pages"]


def test_skips_files_not_matching_export_pattern(spark):
    matching = ["exports/pos/a/b/store_sales_9.csv", "exports/pos/store_sales.csv"]
    ignored = [
        f"{POS_FILE}.tmp",
        "exports/pos/STORE_SALES.csv",
        "exports/pos/store_sales/x.csv",
        "store_sales.csv",
    ]
    files = create_df(
        spark, "file_path string", [(path,) for path in matching + ignored]
    )
    assert values(POS_EXPORTS.own_files(files), "file_path") == matching


def test_maps_columns_using_each_file_header(spark):
    files = create_pos_files_df(
        spark,
        '\ufeff\r\nstore_id,extra,"transaction_id",store_id\r\nS1,x,A,S2,surplus\r\n\r\n"",x, B \r\n',
        "transaction_id,Store_Id\nC,S1\nC,S1",
        "transaction_id,store_id\nD\n",
        "transaction_id,store_id\n",
        None,
    )
    rows = values(POS_EXPORTS.rows(files), "transaction_id", "store_id")
    assert rows == [(" B ", None), ("A", "S1"), ("C", None), ("C", None), ("D", None)]


def test_rejects_lines_with_malformed_quotes(spark):
    malformed = [
        'A,"cut off',
        'B,in"side',
        'C,"after"wards',
        'D,"doubled""quote"',
        'E,"escaped end\\"',
    ]
    files = create_pos_files_df(
        spark,
        "\n".join(["transaction_id,store_id", *malformed, "F,S1"]),
        '"transaction_id\nG',
    )
    assert values(POS_EXPORTS.rows(files), "transaction_id") == ["F"]
    rejects = values(POS_EXPORTS.rejects(files), "line", "reason")
    assert rejects == [
        *((line, "broken_quotes") for line in malformed),
        ("G", "broken_header"),
    ]


@fast_settings
@given(st.lists(st.text('",\\ a\té\u2028🎵', min_size=1), min_size=30))
@example(['\\"' * 50_000])
def test_both_csv_dialects_round_trip(spark, texts):
    dialects = {
        POS_EXPORTS: (
            POS_FILE,
            {"doublequote": False, "escapechar": "\\", "quoting": csv.QUOTE_ALL},
        ),
        CATALOG_EXPORTS: ("product_catalog.csv", {}),
    }
    for export, (path, dialect) in dialects.items():
        content = io.StringIO()
        csv.writer(content, **dialect).writerows(
            [("product_id", "unit_price"), *zip(texts, texts)]
        )
        files = tables(
            spark, **{export.deliveries: [export_file(1, path, content.getvalue())]}
        )[export.deliveries]
        assert values(export.rows(files), "product_id", "unit_price") == sorted(
            zip(texts, texts)
        )


def test_quoted_csv_round_trips_with_and_without_schema_inference(spark, tmp_path):
    df = create_df(spark, "name string, units int, price double", [('a "b"', 2, 1.5)])
    write_quoted_csv(df.coalesce(1), str(tmp_path / "out"), extension="txt")
    assert (
        next(tmp_path.glob("out/*.txt")).read_text()
        == '"name","units","price"\n"a ""b""","2","1.5"\n'
    )
    assert values(read_csv(spark, f"{tmp_path}/out/*.txt")) == [('a "b"', "2", "1.5")]
    assert read_csv(spark, f"{tmp_path}/out", infer_types=True).dtypes == df.dtypes
