"""Readers for the corpus tables in a data folder, and settings for preparing training data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from vaultmart.llm.mix_schedule import MixOptions
from vaultmart.session import configure_session

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_OPTIONS = MixOptions(budget=1.5, max_epochs=2)
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``pages`` or ``embeddings``."""
    return configure_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the holdout set used to evaluate the classifier."""
    return crc32(col("doc_id").cast("string")) % FOLDS == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality classifier's training labels, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())
