"""Helpers for building data folders with synthetic edge-case rows for every rule."""

import math
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.making import CSV_HEADER, line
from vaultmart.sources.tables import STORED_NAMES

TABLE_NAMES = ("raw_lines", "landing_lines", *STORED_NAMES.values())
MONTH_START = datetime(2023, 8, 1)
LATE_ARRIVAL_TIME = datetime(2023, 12, 20, 2)


def make_edge_case_raw_lines() -> list[dict]:
    """Build raw lines with boundary values and conflicting records for the same line key."""
    values_by_column = {
        "invoice_no": [None, "", "C", "c1", "4C8C", " 9", "😀"],
        "stock_code": [None, "", " 77A", "77a", "￿", "😀"],
        "description": [None, "", "  tin mug ", "é\nÉ", "😀"],
        "quantity": [None, 0, 1000, 1001, -3, 700_000],
        "invoice_date": [
            None,
            "",
            "2023-02-30 10:00:00",
            "2023-03-05 24:00:00",
            "2023-03-05 10:00:60",
            "2023-03-05 10:00:00\n",
            "2023-3-5 10:00:00",
            "2023-03-05T10:00:00",
            "05/03/2023 10:00",
            "1899-12-31 23:59:59",
            "2020-02-29 23:59:59",
            "2024-01-09 00:00:00",
        ],
        "unit_price": [
            None,
            0.0,
            -0.0,
            -1.0,
            0.00004,
            0.00005,
            2.00005,
            math.nan,
            math.inf,
            1e6,
        ],
        "customer_id": [None, 0, -1, 2**63 - 1],
        "country": [None, "", "all", "norland", "Norland "],
    }
    single_column_cases = [
        line(**{"invoice_no": f"odd-{column}-{index}", column: value})
        for column, values in values_by_column.items()
        for index, value in enumerate(values)
    ]
    numeric_boundary_cases = [
        line(invoice_no="601", quantity=-(2**31), unit_price=0.0),
        line(invoice_no="602", quantity=2**31 - 1, unit_price=0.0001),
        line(invoice_no="603", quantity=1, unit_price=999_999.99994),
        line(invoice_no="604", quantity=1, unit_price=999_999.99995),
        line(invoice_no="605", quantity=0, unit_price=math.inf),
    ]
    key_conflict_cases = [
        *[line()] * 3,
        line(customer_id=8, country="Sudland", delivered_at=MONTH_START),
        line(customer_id=None, description="TIN CUP", delivered_at=MONTH_START),
        line(invoice_no="5007", stock_code="7A", quantity=5),
        line(
            invoice_no="50",
            stock_code="077A",
            quantity=1,
            delivered_at=LATE_ARRIVAL_TIME,
        ),
        line(invoice_no="610", invoice_date="2021-06-06 08:00:00"),
        line(
            invoice_no="C610",
            invoice_date="2021-06-06 08:00:00",
            quantity=-2,
            delivered_at=LATE_ARRIVAL_TIME,
        ),
        line(invoice_no="611"),
        line(invoice_no="C611"),
    ]
    basket_cases = [
        line(invoice_no=f"basket-{basket}", stock_code=code, customer_id=100 + basket)
        for basket in range(12)
        for code in ["", "77A", "￿", "😀", "B", "D"][basket // 10 :]
    ]
    return (
        single_column_cases + numeric_boundary_cases + key_conflict_cases + basket_cases
    )


def make_malformed_landing_lines() -> list[dict]:
    """Build landing lines for deliberately malformed CSV files."""
    record = "1,A,MUG,2,2023-03-05 10:00:00,1.5,7,Norland"
    lines_by_file = {
        "twice named.csv": [f"{CSV_HEADER},UnitPrice", f"{record},2"],
        "quoted/header.csv": [CSV_HEADER.replace("Price", '"Price"'), record],
        "broken header.csv": [f'"{CSV_HEADER}', record],
        "empty header.csv": ["", CSV_HEADER, record],
        "records.csv": [
            CSV_HEADER,
            ",,,,,,,",
            '"","","","","","","",""',
            " ",
            *[
                record.replace("MUG", text)
                for text in ('7" MUG', '"7"" MUG"', '"A"B', '"A,B"')
            ],
            *[
                record.replace(",2,", f",{n},")
                for n in ("2.0", "2.5", " 2", "2147483648", '"2"')
            ],
            *[
                record.replace("1.5", price)
                for price in ("NaN", "1e999", "1e2", "1.5d", "-.5")
            ],
        ],
    }
    rows = [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for file_name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    return [
        *rows,
        {"file_name": "no first line.csv", "line_no": 2, "line_text": CSV_HEADER},
    ]


def write_edge_case_folder(source: Path, target: Path) -> str:
    """Copy a data folder and append edge-case rows to each table."""
    for name in TABLE_NAMES:
        table = pq.read_table(source / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            _make_edge_case_rows(name, table.slice(0, 1).to_pylist()[0]), table.schema
        )
        pq.write_table(
            pa.concat_tables([table, edge_cases]), target / f"{name}.parquet"
        )
    return str(target)


def write_empty_folder(source: Path, target: Path) -> str:
    """Write empty tables with the same schemas as those in the source folder."""
    for name in TABLE_NAMES:
        schema = pq.read_schema(source / f"{name}.parquet")
        pq.write_table(schema.empty_table(), target / f"{name}.parquet")
    return str(target)


def _make_edge_case_rows(table_name: str, template_row: dict) -> list[dict]:
    match table_name:
        case "raw_lines":
            return make_edge_case_raw_lines()
        case "landing_lines":
            return make_malformed_landing_lines()
        case "stored_data_quality":
            latest_row = template_row | {"check_date": date(2024, 2, 1)}
            return [
                latest_row,
                latest_row
                | {
                    "missing_customer_id_ratio": math.nan,
                    "written_at": LATE_ARRIVAL_TIME,
                },
            ]
        case "stored_sales_summary":
            return [
                template_row
                | {"sales_date": date(2023, 3, 5), "written_at": datetime(2030, 1, 1)}
            ]
        case "stored_sat_invoice":
            return [
                template_row,
                template_row
                | {"return_status": "Void", "effective_from": LATE_ARRIVAL_TIME},
            ]
        case _:
            return [
                template_row,
                template_row | {"hub_invoice_hash_key": "no such line"},
            ]
