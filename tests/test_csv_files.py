"""Tests for reading and writing CSV. The malformed lines and unusual SKUs are synthetic."""

import csv

import pytest

from kitstock.jobs import feed, feed_sql, files, files_sql, streams, streams_sql
from kitstock.schemas import FILE_LINES, STOCK_EXPORT
from kitstock.sources.csv_files import LOSSLESS_CSV, read_csv, write_csv_files
from kitstock.sources.store import Store
from tests import worked_example
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_dataframe,
    settings,
    write_source,
)

HEADER = "Item,Location,Sublocation,Serial,Quantity"

EXPECTED_ROWS_BY_LINE = {
    "A,L1,,,5": ("A", "L1", "", "", 5),
    '"B,1","Rack ""4""","",S,"1,200"': ("B,1", 'Rack "4"', "", "S", 1),
    '\\N,NULL,"NULL",null,\\N': (None, None, "NULL", "null", None),
    " É前 ,\tL1 ,x,y,3.5,surplus,more": (" É前 ", "\tL1 ", "x", "y", 4),
    "#short,L1": ("#short", "L1", None, None, None),
    " \t": (" \t", None, None, None, None),
    ",,,,": ("", "", "", "", 0),
    '",NULL,","""",,,-2.5 ea': (",NULL,", '"', "", "", -3),
    "C,L1,,,4006381333931": ("C", "L1", "", "", 2**31 - 1),
    '"{}",L1,,,none'.format('""x' * 20000): ('"x' * 20000, "L1", "", "", 0),
    HEADER: ("Item", "Location", "Sublocation", "Serial", 0),
}


@pytest.mark.parametrize("line_end", ["\r\n", "\n"])
def test_loads_every_line_of_file_on_disk(spark, tmp_path, line_end):
    folder = tmp_path / "exports"
    folder.mkdir()
    (folder / "stock.csv").write_bytes(
        "".join(line + line_end for line in [HEADER, *EXPECTED_ROWS_BY_LINE]).encode()
    )
    for _ in range(2):
        loaded_df = files.csv_stock_load(
            spark, {}, str(tmp_path / "output"), stock_folder=str(folder)
        )
    assert_rows_equal(loaded_df, list(EXPECTED_ROWS_BY_LINE.values()))


def test_multi_partition_read_drops_only_the_header(spark, tmp_path):
    (tmp_path / "stock.csv").write_bytes(
        "\r\n".join([HEADER, *[f"é,L,,,{i}" for i in range(200)]]).encode()
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "31"}):
        loaded_df = read_csv(spark, str(tmp_path), STOCK_EXPORT)
        assert loaded_df.rdd.getNumPartitions() > 50
        assert_rows_equal(loaded_df, [("é", "L", "", "", i) for i in range(200)])


def test_long_file_is_split_into_part_files_with_headers(spark, tmp_path):
    body = [f"item{i},L,,,{i}" for i in range(25)]
    lines = [("long.csv", i + 9, text) for i, text in enumerate([HEADER, *body])]
    write_csv_files(
        make_dataframe(spark, lines[::-1], FILE_LINES), str(tmp_path), lines_per_part=10
    )
    parts = [
        path.read_bytes().decode().split("\r\n")
        for path in sorted(tmp_path.glob("*/*/part-*"))
    ]
    assert [part[0] for part in parts] == [HEADER] * 4
    assert [line for part in parts for line in part[1:-1]] == body
    assert_rows_equal(
        read_csv(spark, str(tmp_path), STOCK_EXPORT).select("quantity"),
        [(i,) for i in range(25)],
    )


def test_export_round_trip_is_lossless(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " a\t",
        "a,b",
        '"',
        '""',
        "a\nb",
        "a\r\nb",
        "\r",
        "#x",
        "\\",
        '\\"',
        "\\N",
        "NULL",
        "é🔧",
    ]
    quantities = [-1.0, 0.1, 1 / 3, 16777217.0, 1e300, 5e-324]
    rows = [(text, texts[-i], quantities[i % 6]) for i, text in enumerate(texts)]
    export_df = make_dataframe(spark, rows, "sku string, part string, units double")
    Store(spark, str(tmp_path)).replace("feed", export_df, LOSSLESS_CSV)
    assert set(map(tuple, Store(spark, str(tmp_path)).read("feed").collect())) == set(
        rows
    )


def test_export_overwrites_previous_output_with_standard_csv(
    spark, shop, odd_source, tmp_path
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        feed.feed_export(spark, odd_source, str(tmp_path))
    assert len(list(tmp_path.rglob("*.csv"))) > 1
    assert_rows_equal(
        feed.feed_export(spark, shop, str(tmp_path)), worked_example.EXPECTED_FEED
    )
    assert [path.name for path in tmp_path.iterdir()] == ["feed_export"]
    skus = [
        row["sku"]
        for path in tmp_path.rglob("*.csv")
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert sorted(skus) == [row[0] for row in worked_example.EXPECTED_FEED]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (files.csv_stock_load, files_sql.CSV_STOCK_LOAD_SQL),
        (files.csv_recipe_load, files_sql.CSV_RECIPE_LOAD_SQL),
        (feed.channel_feed_from_files, feed_sql.CHANNEL_FEED_FROM_FILES_SQL),
        (streams.stream_export_files, streams_sql.STREAM_EXPORT_FILES_SQL),
    ],
    ids=["stock", "recipes", "feed", "stream"],
)
def test_handles_arbitrary_file_names(spark, tmp_path, job, sql):
    names = [
        "东京仓库库存盘点结果导出文件第一部分.csv",
        "n" * 300,
        "n" * 299 + "m",
        "../_a/b%20=*.csv",
        "",
    ]
    lines = [
        (name, i, text)
        for name in names
        for i, text in enumerate([HEADER, f"MNT-A,L1,,,{len(name)}"], 1)
    ]
    source = write_source(
        tmp_path,
        **worked_example.TABLES,
        stock_export_lines=lines,
        recipe_sheet_lines=lines,
    )
    assert_matches_sql(job(spark, source), source, sql)
