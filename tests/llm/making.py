"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "key row digest content salt members fingerprint anchor start end words size block found "
    "row_no copy_no score rank shard quality statistics a.b `odd`"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two\u00a0Words\x1fapart\u0085by\u2003odd spaces",
    "ÉCOLE e\u0301cole İstanbul ΟΔΟΣ J\u030c ǅ ﬁn 漢字かな 👩\u200d👩\u200d👧 \x00 \ufeff",
    "it's we'll 'tis 12,345.6 <|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> </w>",
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a three-partition DataFrame from (doc_id, text) or (doc_id, text, source) rows."""
    records = [dict(zip(("doc_id", "text", "source"), row)) for row in rows]
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMNS``, using its name as the literal value."""
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def generate_text(seed: int, n_words: int) -> str:
    """Generate a deterministic sequence of random words that differs for each seed."""
    return " ".join(
        f"w{n}" for n in random.Random(seed).choices(range(100_000), k=n_words)
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))
