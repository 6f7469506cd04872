"""Access to all warehouse tables under one root path, with one folder per layer."""

import copy
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from vaultmart.schemas import CORE_TABLES, SUPPORT_TABLES, TABLES
from vaultmart.session import configure_key_compression, configure_session
from vaultmart.storage.scratch import create_scratch_folder, remove_if_scratch
from vaultmart.storage.table import MicroBatch, Table


class Warehouse:
    """The tables under ``root``, accessed by name: ``warehouse["fact_sales"].read()``.

    ``buckets`` fixes the bucket count of the line-level vault tables; by default it scales with
    the size of the deliveries and the vault. ``parallel_writes`` is the maximum number of
    independent tables written concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        buckets: int | None = None,
        parallel_writes: int = 6,
    ):
        self.spark = configure_session(spark)
        configure_key_compression(spark)
        self.root = root.rstrip("/")
        self.buckets = buckets
        self.parallel_writes = parallel_writes
        self.batch: MicroBatch | None = None

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty, temporary warehouse in this run's shared scratch space."""
        return cls(spark, create_scratch_folder(spark))

    def __getitem__(self, name: str) -> Table:
        spec = TABLES[name]
        return Table(self.spark, f"{self.root}/{spec.layer}/{name}", spec, self.batch)

    def __contains__(self, name: str) -> bool:
        return self[name].version().number >= 0

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table."""
        return self[name].read()

    def create_tables(self) -> None:
        """Create any missing core and support tables, leaving existing ones unchanged."""
        self.for_each(
            CORE_TABLES + SUPPORT_TABLES, lambda spec: self[spec.name].create()
        )

    def reclaim_scratch(self) -> None:
        """Delete superseded and uncommitted writes located in this run's scratch space.

        Must not run concurrently with a write. Only vault tables keep earlier versions readable.
        """
        for spec in CORE_TABLES:
            table = self[spec.name]
            stale_folders = (
                table.unfinished_folders()
                if spec.layer == "vault"
                else table.unused_folders()
            )
            for folder in stale_folders:
                remove_if_scratch(self.spark, folder)

    def register_views(self) -> None:
        """Register the current snapshot of every existing table as a Spark SQL temporary view."""
        for name in TABLES:
            if name in self:
                self.read(name).createOrReplaceTempView(name)

    def for_batch(self, batch: MicroBatch) -> "Warehouse":
        """Return a copy of this warehouse whose tables commit ``batch`` exactly once."""
        batch_warehouse = copy.copy(self)
        batch_warehouse.batch = batch
        return batch_warehouse

    def side_by_side(self, *write_funcs: Callable[[], object]) -> None:
        """Run independent writes concurrently, wait for all of them and raise the first failure.

        Small writes cannot saturate a cluster on their own, so overlapping improves utilization.
        """
        if self.parallel_writes == 1 or len(write_funcs) == 1:
            for write_func in write_funcs:
                write_func()
            return
        with ThreadPoolExecutor(self.parallel_writes) as pool:
            futures = [
                pool.submit(
                    copy_context().run,
                    inheritable_thread_target(self.spark)(write_func),
                )
                for write_func in write_funcs
            ]
        for future in futures:
            future.result()

    def for_each[T](
        self, items: Iterable[T], write_func: Callable[[T], object]
    ) -> None:
        """Call ``write_func`` on each item concurrently, using ``side_by_side``."""
        self.side_by_side(*[partial(write_func, item) for item in items])
