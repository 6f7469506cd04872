"""End-to-end tests for CLI commands, invoked as a scheduler would run them."""

import pyarrow.parquet as pq
import pytest

from tests.making import CSV_HEADER, line, make_raw_table
from vaultmart.cli import main

pytestmark = pytest.mark.usefixtures("spark")


def test_loads_csv_files_and_queries_warehouse(tmp_path, capsys):
    warehouse = str(tmp_path / "warehouse")
    input_dir = tmp_path / "inbox"
    report_dir = tmp_path / "report"
    input_dir.mkdir()
    (input_dir / "day.csv").write_text(
        f"{CSV_HEADER}\n1,A,MUG,2,2023-03-05 10:00:00,1.5,7,Norland\n"
    )

    main(["load", warehouse, "--csv", str(input_dir), "--run-time", "2023-03-06"])
    main(["rebuild", warehouse, "--months", "2023-03"])
    main(["compact", warehouse, "fact_sales"])
    main(["metrics", warehouse])
    assert (
        "# TYPE latest_sales_volume gauge\nlatest_sales_volume 3.0\n"
        in capsys.readouterr().out
    )
    main(["sql", warehouse, "SELECT check_date FROM data_quality"])
    assert "2023-03-06" in capsys.readouterr().out
    main(["query", "top_products_30d", warehouse, "--output", str(report_dir)])
    assert pq.read_table(report_dir)["description"].to_pylist() == ["MUG"]


def test_rebuild_publishes_streamed_vault_data(tmp_path, capsys):
    warehouse = str(tmp_path / "warehouse")
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    pq.write_table(
        make_raw_table(line(), line(customer_id=None)), input_dir / "day.parquet"
    )

    main(["stream", warehouse, "vault", str(input_dir)])
    main(["rebuild", warehouse])
    main(["metrics", warehouse])
    assert "missing_customer_id_ratio 1.0" in capsys.readouterr().out
    main(["withdraw", warehouse, str(input_dir), "2023-03-06", "2023-03-07"])
    main(["metrics", warehouse])
    assert "latest_sales_volume" not in capsys.readouterr().out


def test_strict_load_exits_with_failure_reason(tmp_path):
    pq.write_table(make_raw_table(line(quantity=None)), tmp_path / "lines.parquet")
    with pytest.raises(SystemExit, match="null_quantity: 1"):
        main(
            [
                "load",
                f"{tmp_path}/new",
                "--parquet",
                f"{tmp_path}/lines.parquet",
                "--strict",
            ]
        )


@pytest.mark.parametrize("command", ["metrics", "rebuild"])
def test_nonexistent_warehouse_exits_with_error(tmp_path, command):
    with pytest.raises(SystemExit, match="has no table"):
        main([command, str(tmp_path / "typo")])
    assert not (tmp_path / "typo").exists()


def test_lists_queries_with_descriptions(capsys):
    main(["queries"])
    assert (
        "The ten best-selling products of the last 30 days." in capsys.readouterr().out
    )
