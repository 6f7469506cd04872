"""Tests for ingesting CSV files from disk. All content, including malformed lines, is synthetic."""

import csv
import gzip
import random

import pytest

from tests.comparing import collect_sorted_rows
from tests.making import CSV_HEADER, RUN_TIME
from vaultmart.session import setting
from vaultmart.sources.csv_files import land_files

RECORD = "1,A,MUG,2,2023-03-05 10:00:00,1.5,7.0,Norland"


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    return input_dir


def test_csv_writer_output_round_trips(warehouse, inbox):
    rng = random.Random(1)
    texts = ["".join(rng.choices('a," \\é😀', k=rng.randint(1, 8))) for _ in range(300)]
    texts.append('a","' * 20_000)
    with open(inbox / "written.csv", "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file)
        writer.writerow(CSV_HEADER.split(","))
        writer.writerows([text, "A", text, 1, "", 1, "", text] for text in texts)

    land_files(warehouse, str(inbox), RUN_TIME)
    actual = collect_sorted_rows(
        warehouse.read("raw_retail"), "invoice_no", "description", "country"
    )
    assert actual == sorted((text, text, text) for text in texts)


def test_each_file_is_parsed_using_its_own_header(warehouse, inbox):
    reordered_header = (
        "Country,Note,CustomerID,UnitPrice,InvoiceDate,Quantity,Description,StockCode"
    )
    (inbox / "with mark.csv").write_text(
        f"{CSV_HEADER}\n{RECORD}", encoding="utf-8-sig"
    )
    (inbox / "packed.csv.gz").write_bytes(
        gzip.compress(f"{CSV_HEADER}\n{RECORD}\n".encode())
    )
    (inbox / "reordered.csv").write_text(
        f"{reordered_header},InvoiceNo\nNorland,x,7,1.5,2023-03-05 10:00:00,2,MUG,A,1\n"
    )
    land_files(warehouse, str(inbox), RUN_TIME)
    expected = ("1", "A", "MUG", 2, "2023-03-05 10:00:00", 1.5, 7, "Norland", 3.0)
    assert (
        collect_sorted_rows(
            warehouse.read("raw_retail").drop("delivered_at", "file_name")
        )
        == [expected] * 3
    )


def test_malformed_lines_are_quarantined_with_raw_text(warehouse, inbox):
    malformed = {
        RECORD.replace("MUG", '"MUG'): "broken_quoting",
        f"{RECORD},more": "wrong_field_count",
        RECORD.replace(",2,", ",two,"): "bad_quantity",
        RECORD.replace("1.5", "NaN"): "bad_unit_price",
        RECORD.replace("7.0", "7.5"): "bad_customer_id",
    }
    (inbox / "mixed.csv").write_text("\n".join([CSV_HEADER, *malformed, "", RECORD]))
    (inbox / "headless.csv").write_text(RECORD)

    land_files(warehouse, str(inbox), RUN_TIME)
    assert warehouse.read("raw_retail").count() == 1
    assert collect_sorted_rows(
        warehouse.read("landing_quarantine"), "line_no", "line_text", "reason"
    ) == [
        (1, RECORD, "refused_file"),
        *[
            (line_no, *text_and_reason)
            for line_no, text_and_reason in enumerate(malformed.items(), start=2)
        ],
    ]


def test_file_report_lists_missing_header_columns(warehouse, inbox):
    header = CSV_HEADER.replace("Price", "price").replace("Invoice,", "")
    (inbox / "short.csv").write_text(f"{header}\n{RECORD}")
    land_files(warehouse, str(inbox), RUN_TIME)
    report_df = warehouse.read("landed_files")
    assert collect_sorted_rows(report_df.drop("file_name")) == [
        (False, "Invoice,Price", 1, 0, 0)
    ]


def test_line_numbers_are_preserved_across_partitions(spark, warehouse, inbox):
    (inbox / "long.csv").write_text(
        "".join(f"{line_no}\r\n" for line_no in range(1, 2001))
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", 1000):
        assert spark.read.text(str(inbox)).rdd.getNumPartitions() > 5
        land_files(warehouse, str(inbox), RUN_TIME)
    lines = collect_sorted_rows(
        warehouse.read("landing_quarantine"), "line_no", "line_text"
    )
    assert lines == [(line_no, str(line_no)) for line_no in range(1, 2001)]


def test_empty_folder_produces_empty_table(warehouse, inbox):
    land_files(warehouse, str(inbox), RUN_TIME)
    assert warehouse.read("raw_retail").isEmpty()


def test_hidden_and_empty_files_are_quarantined_by_name(warehouse, inbox):
    for name in ("_x.csv", "day 2/.y.csv", "_held/z.csv", "day 2/good.csv"):
        (inbox / name).parent.mkdir(exist_ok=True)
        (inbox / name).write_text(f"{CSV_HEADER}\n{RECORD}")
    for name in ("empty.csv", "_SUCCESS"):
        (inbox / name).touch()

    land_files(warehouse, str(inbox), RUN_TIME)
    assert warehouse.read("raw_retail").count() == 1
    quarantined = collect_sorted_rows(
        warehouse.read("landing_quarantine"), "file_name", "reason"
    )
    assert [(path.split("inbox/")[-1], reason) for path, reason in quarantined] == [
        ("_held", "hidden_name"),
        ("_x.csv", "hidden_name"),
        ("day 2/.y.csv", "hidden_name"),
        ("empty.csv", "empty_file"),
    ]
