"""Per-line cost stays constant as product and delivery counts grow. All test data is synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, sequence

from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.making import RUN_TIME, line, make_raw_df
from vaultmart.schemas import LINE_KEY, LINE_MONTH
from vaultmart.staging.cleaning import clean
from vaultmart.staging.psa import stage
from vaultmart.staging.queries import psa_build
from vaultmart.storage.scratch import materialize
from vaultmart.vault import loading


def generate_raw_lines(spark, count: int, **expressions: str) -> DataFrame:
    """Generate raw lines in one partition. Column expressions can reference row number ``n``."""
    row_number = explode(sequence(lit(1), lit(count)))
    overrides = {name: expr(sql) for name, sql in expressions.items()}
    numbered_df = make_raw_df(spark, line()).coalesce(1).withColumn("n", row_number)
    return numbered_df.withColumns({"invoice_no": expr("string(n)")} | overrides).drop(
        "n"
    )


def generate_high_cardinality_lines(spark) -> DataFrame:
    return generate_raw_lines(spark, 240_000, stock_code="string(pmod(hash(n), 30000))")


def bytes_per_product_key(folder: Path) -> float:
    (file,) = folder.rglob("part-*.parquet")
    metadata = pq.read_metadata(file)
    column_chunk = metadata.row_group(0).column(
        metadata.schema.names.index("hub_product_hash_key")
    )
    return column_chunk.total_compressed_size / column_chunk.num_values


def test_table_dictionary_encodes_high_cardinality_keys(spark, warehouse):
    warehouse["psa"].replace(
        stage(clean(generate_high_cardinality_lines(spark)), RUN_TIME)
    )
    assert bytes_per_product_key(Path(warehouse.root)) < 6


def test_link_files_are_sorted_by_month_and_line_key(spark, warehouse):
    raw_df = generate_raw_lines(
        spark, 200, invoice_date="concat('2023-0', 1 + n % 3, '-05 10:00:00')"
    )
    loading.load_vault(
        warehouse, stage(clean(raw_df), RUN_TIME), ["link_invoice_country"]
    )
    arrow_tables = [
        pq.ParquetFile(file).read()
        for file in Path(warehouse.root).rglob("part-*.parquet")
    ]
    assert sum(map(len, arrow_tables)) == 200
    for table in arrow_tables:
        assert table == table.sort_by(
            [(LINE_MONTH, "ascending"), (LINE_KEY, "ascending")]
        )


def test_product_is_shuffled_once_across_all_deliveries(spark, as_if_large):
    raw_df = generate_raw_lines(
        spark,
        30,
        description="if(n = 3, NULL, concat('MUG ', n))",
        invoice_date="concat('2023-03-05 10:00:', 10 + n)",
        delivered_at="timestamp_seconds(1700000000 + n div 4 * 86400)",
    )
    candidates_df = loading.build_candidate_rows(
        stage(clean(materialize(raw_df)), None), "sat_product"
    )
    (shuffle,) = [
        node
        for node in get_physical_plan(candidates_df).splitlines()
        if "Exchange" in node
    ]
    assert "load_datetime" not in shuffle
    assert collect_sorted_rows(candidates_df, "description") == [("MUG 2",)]


@pytest.mark.parametrize("codec", [None, "snappy"])
def test_export_dictionary_encodes_high_cardinality_keys(spark, tmp_path, codec):
    generate_high_cardinality_lines(spark).write.parquet(
        str(tmp_path / "raw_lines.parquet")
    )
    session = spark.newSession()
    if codec:
        session.conf.set("spark.sql.parquet.compression.codec", codec)
    keys_df = psa_build(session, str(tmp_path)).select("hub_product_hash_key")
    keys_df.coalesce(1).write.parquet(str(tmp_path / "export"))
    assert bytes_per_product_key(tmp_path / "export") < 8
