"""Scratch storage for intermediate results in the cluster's shared checkpoint directory.

Each result gets a new, randomly named folder under ``spark.checkpoint.dir``. These folders are
the only data this library ever deletes, either on process exit or as soon as they are no longer
needed.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from vaultmart.storage.folders import Folder

# Spark splits files only at row group boundaries, and well-compressed row groups would otherwise
# hold millions of rows.
ROWS_PER_GROUP = 100_000

_scoped_folders: ContextVar[list[Folder]] = ContextVar("made_in_scope")
# Maps each scratch path created by this process to the external tables located under it.
_owned_scratch_paths: dict[str, dict[str, SparkSession]] = {}


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="vaultmart-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty scratch folder for this run and return its path."""
    folder = Folder(spark, f"{get_shared_root(spark)}/vaultmart-{uuid4().hex}")
    folder.file_system.mkdirs(folder.location)
    folder.file_system.deleteOnExit(folder.location)
    _scoped_folders.get([]).append(folder)
    _owned_scratch_paths[folder.path] = {}
    return folder.path


def drop_table_on_cleanup(spark: SparkSession, table: str, path: str) -> None:
    """Register an external table to be dropped on cleanup, if ``path`` is in a scratch folder."""
    for scratch_path, tables in _owned_scratch_paths.copy().items():
        if path.startswith(f"{scratch_path}/"):
            tables[table] = spark


@contextmanager
def scratch_scope() -> Iterator[list[Folder]]:
    """Delete the block's scratch folders on exit, so they do not accumulate in a streaming job."""
    created_folders: list[Folder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield created_folders
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            for table, spark in _owned_scratch_paths.pop(folder.path).items():
                spark.sql(f"DROP TABLE IF EXISTS {table}")
            folder.file_system.delete(folder.location, True)
            folder.file_system.cancelDeleteOnExit(folder.location)


def releasing_scratch[**P](job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a job to delete the scratch folders it creates, except those its result reads."""

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        outer_scope = _scoped_folders.get([])
        with scratch_scope() as created_folders:
            result_df = job(*args, **kwargs)
            input_path_parts = {
                part for file in result_df.inputFiles() for part in file.split("/")
            }
            for folder in [
                folder
                for folder in created_folders
                if folder.location.getName() in input_path_parts
            ]:
                created_folders.remove(folder)
                outer_scope.append(folder)
        return result_df

    return wrapper


def remove_if_scratch(spark: SparkSession, path: str) -> bool:
    """Delete a folder only if it is inside this run's scratch space. Return True if deleted."""
    folder = Folder(spark, path)
    is_owned = folder.path.startswith(
        tuple(f"{root}/" for root in _owned_scratch_paths.copy())
    )
    return is_owned and folder.file_system.delete(folder.location, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch space and read them back as a plain Parquet scan.

    This truncates the lineage and survives executor loss. It also helps downstream joins in two
    ways: Spark uses the actual table size to decide whether to broadcast, and for larger tables
    it can split skewed keys, which it does not do when a join directly follows an aggregation.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    rows.write.option("parquet.block.row.count.limit", ROWS_PER_GROUP).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for the duration of the block, preserving partitioning and lineage.

    Shuffle files are also cleaned up on exit, rather than left until garbage collection.
    """
    lineage_rdd = None
    try:
        rows.persist().count()
        lineage_rdd = rows.select().rdd
        yield rows
    finally:
        rows.unpersist()
        if lineage_rdd is not None:
            lineage_rdd.cleanShuffleDependencies(blocking=True)
