"""A versioned, copy-on-write Parquet table with atomic rebuilds and merges."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotemill.session import cached
from quotemill.sources.files import Folder, partition_name
from quotemill.sources.tables import collect_distinct_values, empty_table, write_table

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class Version:
    """A table snapshot that maps each partition to the write directory containing it.

    ``write`` identifies the latest write, and ``notes`` is the metadata committed with the snapshot.
    """

    table: "MergedTable"
    number: int = 0
    parts: Mapping[str, str] = field(default_factory=dict)
    write: str = ""
    notes: Mapping[str, object] = field(default_factory=dict)

    def read(self, values: Iterable[object] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions matching ``values`` without listing the others."""
        return self._scan(
            self.parts if values is None else self.table.part_names(values)
        )

    def read_last_part(self) -> DataFrame:
        """Read the partition with the greatest non-null value, such as the latest day."""
        return self._scan(
            sorted(self.parts.keys() - self.table.part_names([None]))[-1:]
        )

    def read_last_write(self, others: bool = False) -> DataFrame:
        """Read the partitions replaced by the latest write or, if ``others`` is set, the unchanged ones."""
        return self._scan(
            name
            for name, write_id in self.parts.items()
            if (write_id == self.write) != others
        )

    def successor(self, **notes: object) -> "Version":
        """Return the next version, with the same data and new commit metadata."""
        return replace(self, number=self.number + 1, notes=notes)

    def publish(self) -> None:
        """Commit this version atomically. Fails if another version was committed concurrently."""
        manifest = {"parts": self.parts, "write": self.write, "notes": self.notes}
        self.table.versions.write_new(f"{self.number}.json", json.dumps(manifest))

    def _scan(self, partitions: Iterable[str]) -> DataFrame:
        data, schema = self.table.data, self.table.schema
        paths = [
            f"{data.path}/{self.parts[name]}/{name}"
            for name in partitions
            if name in self.parts
        ]
        if not paths:
            return empty_table(
                data.spark,
                {column.name: column.dataType.simpleString() for column in schema},
            )
        return (
            data.spark.read.schema(schema)
            .option("basePath", data.path)
            .parquet(*paths)
            .selectExpr(*schema.names)
        )


class MergedTable:
    """A versioned table at ``path``, optionally partitioned by the column ``part``.

    Overwriting Parquet is not atomic, so data files are immutable. Each write creates a directory
    under ``_data``, and a numbered manifest under ``_versions`` maps each partition to its directory.
    Readers therefore see a consistent snapshot even if a job fails midway, and running queries keep
    their input files. A merge reads and rewrites only the affected partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        part: str | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.path = path
        self.schema = schema
        self.part = part
        self.sort_by = sort_by
        self.data = Folder(spark, f"{path}/_data")
        self.versions = Folder(spark, f"{path}/_versions")
        self._known = Version(self)

    def latest(self) -> Version:
        """Return the latest committed version, or an empty version 0 if there is none."""
        number, step = self._known.number, 1
        while step:
            exists = self.versions.has(f"{number + step}.json")
            number, step = (number + step, 2 * step) if exists else (number, step // 2)
        if number != self._known.number:
            self._known = Version(
                self, number, **json.loads(self.versions.read_text(f"{number}.json"))
            )
        return self._known

    def published(self) -> Version:
        """Return the latest committed version, raising ``FileNotFoundError`` if there is none."""
        if not (version := self.latest()).number:
            raise FileNotFoundError(f"There is no table at {self.path}")
        return version

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not (version := self.latest()).number:
            version.successor().publish()

    def read(self) -> DataFrame:
        return self.published().read()

    def part_names(self, values: Iterable[object]) -> set[str]:
        return {partition_name(self.part, value) for value in values}

    def stage(
        self,
        rows: DataFrame,
        partition_values: Iterable[object] | None = None,
        **notes: object,
    ) -> Version:
        """Write the next version without committing it.

        ``rows`` replace the whole table, or only the partitions in ``partition_values``, which must cover every row.
        """
        current = self.latest()
        write_id = f"write={uuid4().hex}"
        folder = Folder(self.data.spark, f"{self.data.path}/{write_id}")
        write_table(
            rows.selectExpr(*self.schema.names),
            folder.path,
            [self.part] if self.part else [],
            self.sort_by,
        )
        replaced = (
            current.parts.keys()
            if partition_values is None
            else self.part_names(partition_values)
        )
        unchanged = {
            name: prior_write_id
            for name, prior_write_id in current.parts.items()
            if name not in replaced
        }
        written = dict.fromkeys(
            folder.names(f"{self.part}=") if self.part else [""], write_id
        )
        if conflicts := unchanged.keys() & written.keys():
            raise ValueError(
                f"Rows lie outside the partitions that they replace: {sorted(conflicts)}"
            )
        return Version(self, current.number + 1, unchanged | written, write_id, notes)

    def rebuild(self, rows: DataFrame) -> None:
        """Replace the whole table."""
        self.stage(rows).publish()

    def merge(
        self,
        changes: DataFrame,
        merge_fn: MergeFunction,
        token: str = "",
        also: Iterable[object] = (),
    ) -> bool:
        """Replace the partitions in ``changes``, plus those in ``also``, with ``merge_fn(existing, changes)``.

        If the merge is not idempotent, pass an idempotency ``token``: the merge is skipped when it
        matches the last committed token. Returns whether there were any changes.
        """
        self.create()
        current = self.latest()
        if token and current.notes.get("token") == token:
            return True
        with cached(changes):
            if not (partition_values := collect_distinct_values(changes, self.part)):
                return False
            partition_values += also
            self.stage(
                merge_fn(current.read(partition_values), changes),
                partition_values,
                token=token,
            ).publish()
        return True

    def upsert(self, changes: DataFrame, keys: Sequence[str]) -> bool:
        """Insert ``changes``, replacing existing rows with the same non-null keys."""
        return self.merge(
            changes, lambda old, new: old.join(new, list(keys), "anti").unionByName(new)
        )

    def superseded(self) -> list[str]:
        """List directories not referenced by the latest version. They are safe to delete once no job is running."""
        partitions, unreferenced = self.latest().parts, []
        for write_id in self.data.names("write="):
            folder = Folder(self.data.spark, f"{self.data.path}/{write_id}")
            if write_id in partitions.values():
                names = folder.names(f"{self.part}=")
                unreferenced += [
                    f"{folder.path}/{name}"
                    for name in names
                    if partitions.get(name) != write_id
                ]
            else:
                unreferenced.append(folder.path)
        return unreferenced
