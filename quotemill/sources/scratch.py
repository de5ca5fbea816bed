"""Scratch directories on storage shared by all executors.

Intermediate results are materialized here as Parquet. This truncates their lineage, lets multiple
jobs reuse them without recomputation, and makes them resilient to executor loss.
"""

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from functools import cache
from urllib.parse import unquote

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from quotemill.sources.files import Folder

# Broadcast threshold for lookup tables, in bytes of Parquet on disk.
BROADCAST_BYTES = 8 << 20


@cache
def _get_local_root() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch root for local mode, which is deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="quotemill-", ignore_cleanup_errors=True)


def _get_shared_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return f"file:{_get_local_root().name}"


class Scratch(Folder):
    """A new folder, by default under ``spark.checkpoint.dir``. As a context manager, it is removed on exit."""

    _unreleased: set["Scratch"] = set()

    def __init__(self, spark: SparkSession, purpose: str, parent: str | None = None):
        super().__init__(
            spark,
            f"{parent or _get_shared_root(spark)}/quotemill-{purpose}-{uuid.uuid4().hex}",
        )
        self.create()
        self._unreleased.add(self)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *error) -> None:
        self.release()

    def keep(self, rows: DataFrame) -> DataFrame:
        """Eagerly write ``rows`` to this directory and return a DataFrame backed by the written files."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def release(self) -> None:
        """Delete this directory, invalidating any DataFrames that read from it."""
        self._system.delete(self._location, True)
        self._unreleased.discard(self)

    @classmethod
    @contextmanager
    def released_afterwards(cls) -> Iterator[None]:
        """On exit, delete the scratch directories created in the block. Consume their results inside the block."""
        preexisting = set(cls._unreleased)
        try:
            yield
        finally:
            for scratch in cls._unreleased - preexisting:
                scratch.release()


@atexit.register
def _cleanup_scratch_folders() -> None:
    """Delete the remaining scratch directories on process exit, when no DataFrame can still need them."""
    with suppress(Py4JError, OSError):
        for scratch in list(Scratch._unreleased):
            scratch.release()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` for lazy downstream reads, until ``Scratch.released_afterwards`` or the process exits."""
    return Scratch(rows.sparkSession, purpose).keep(rows)


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized, optionally filtered, lookup table if its files are small.

    Broadcasting avoids shuffling the other side, which may have many rows per key. A larger table feeds
    the join directly from a shuffle, so Spark can split skewed keys; an aggregate in between would prevent that.
    """
    folders = {unquote(file.rpartition("/")[0]) for file in lookup.inputFiles()}
    size_bytes = sum(Folder(lookup.sparkSession, folder).size() for folder in folders)
    return broadcast(lookup) if size_bytes <= BROADCAST_BYTES else lookup
