"""Folder listings, renames and small metadata files on any file system that Spark can write to."""

import re
from collections.abc import Iterable
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession

# The characters Spark escapes in partition folder names, and its placeholder for null or empty values.
_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f"#%'*/:=?\[\\\]^{\x7f]""")
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_name(column: str, value: object) -> str:
    """Return the Hive-style ``column=value`` folder name that Spark uses for a partition."""
    escaped = (
        HIVE_DEFAULT_PARTITION
        if value in (None, "")
        else _ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", str(value))
    )
    return f"{column}={escaped}"


class Folder:
    """A folder accessed through the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._location = self._to_path(self.path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def mounted_path(self) -> str | None:
        """Return the folder's OS path, or ``None`` if it is not on a mounted file system."""
        uri = self._system.makeQualified(self._location).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def create(self) -> None:
        self._system.mkdirs(self._location)

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names starting with ``prefix``, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._location)
        )
        return sorted(name for name in names if name.startswith(prefix))

    def size(self) -> int:
        """Return the total size of all files in the folder, in bytes."""
        return self._system.getContentSummary(self._location).getLength()

    def has(self, name: str) -> bool:
        return self._system.exists(self._entry(name))

    def move(self, name: str, target: "Folder", new_name: str) -> None:
        """Move an entry to ``new_name`` in ``target``, failing if the destination already exists."""
        if target.has(new_name) or not self._system.rename(
            self._entry(name), target._entry(new_name)
        ):
            raise OSError(f"Cannot move {self.path}/{name} to {target.path}/{new_name}")

    def move_over(self, name: str, target: "Folder", new_name: str) -> None:
        """Atomically move a file to ``new_name`` in ``target``, overwriting any existing file.

        Mounted file systems use their native rename, which leaves Hadoop's checksum sidecar file behind.
        """
        source = self._entry(name)
        destination = target._entry(new_name)
        target.create()
        if self.mounted_path() is None:
            hadoop_fs = self.spark._jvm.org.apache.hadoop.fs
            rename_options = self.spark.sparkContext._gateway.new_array(
                hadoop_fs.Options.Rename, 1
            )
            rename_options[0] = hadoop_fs.Options.Rename.OVERWRITE
            hadoop_fs.FileContext.getFileContext(
                self._system.getUri(), self._system.getConf()
            ).rename(source, destination, rename_options)
        elif not self._system.getRawFileSystem().rename(source, destination):
            raise OSError(f"Cannot move {self.path}/{name} to {target.path}/{new_name}")

    def write_new(self, name: str, text: str) -> None:
        """Create a small file, failing if it exists. Renaming a temp file prevents partial output after a crash."""
        temp_name = f".{uuid4().hex}"
        with closing(self._system.create(self._entry(temp_name), False)) as file:
            file.write(text.encode())
        self.move(temp_name, self, name)

    def read_text(self, name: str) -> str:
        with closing(self._system.open(self._entry(name))) as file:
            return file.readAllBytes().decode()

    def partition_paths(self, column: str, values: Iterable[object]) -> list[str]:
        """Return the partition paths for ``values``, skipping partitions that do not exist."""
        names = (partition_name(column, value) for value in values)
        return [f"{self.path}/{name}" for name in names if self.has(name)]

    def _entry(self, name: str):
        return self._to_path(f"{self.path}/{name}")
