"""Publish multiple Parquet tables atomically.

Plain Parquet has no transactions, so a job writes its tables to new folders that are invisible to
readers, then commits a small JSON manifest listing the folders of every table:

    <location>/data/<table>/<random name>/part-*.parquet
    <location>/releases/0000000007.json

Readers use the highest-numbered release, so they see either all of a job's output or none of it.
A failed job needs no cleanup, and nothing is ever overwritten or deleted.
"""

import json
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime, timezone
from functools import reduce
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidygrid.errors import ConcurrentUpdateError, MissingTableError
from tidygrid.model import DECLARED_SCHEMAS
from tidygrid.session import map_concurrently
from tidygrid.sources import files
from tidygrid.sources.scratch import new_scratch_path

# The partition label used for a table written without partitioning.
UNPARTITIONED = "all"


@dataclass(frozen=True)
class StoredTable:
    """A table's schema and its Parquet folders, keyed by partition label."""

    schema: StructType
    parts: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        if not self.parts:
            # limit(0) tells the optimiser that the relation is empty, so it can eliminate joins.
            return spark.createDataFrame([], self.schema).limit(0)
        return spark.read.schema(self.schema).parquet(*self.parts.values())

    def read_labelled(self, spark: SparkSession, label_column: str) -> DataFrame:
        """Read the table with each row's partition label as an extra column."""
        partition_dfs = [
            self.only([label]).read(spark).withColumn(label_column, F.lit(label))
            for label in self.parts or [UNPARTITIONED]
        ]
        return reduce(DataFrame.unionByName, partition_dfs)

    def only(self, labels: Iterable[str]) -> "StoredTable":
        """Return a table with only the given partitions, ignoring labels that do not exist."""
        return replace(
            self,
            parts={label: self.parts[label] for label in labels if label in self.parts},
        )

    def without(self, *labels: str) -> "StoredTable":
        """Return a table that excludes the given partitions."""
        excluded = set(labels)
        return self.only(label for label in self.parts if label not in excluded)

    def select(self, columns: Iterable[str]) -> "StoredTable":
        """Return a table backed by the same folders, projected to the given columns."""
        return replace(self, schema=StructType([self.schema[name] for name in columns]))

    def over(self, base: "StoredTable | None") -> "StoredTable":
        """Overlay these partitions on those of `base`, replacing any with the same label."""
        return replace(self, parts={**base.parts, **self.parts}) if base else self


@dataclass(frozen=True, eq=False)
class Snapshot(Mapping[str, DataFrame]):
    """An immutable view of a location, exposed as a mapping from table names to DataFrames."""

    spark: SparkSession
    location: str
    number: int = 0
    tables: Mapping[str, StoredTable] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        return self.stored(name).read(self.spark)

    def __contains__(self, name: object) -> bool:
        return name in self.tables

    def __iter__(self) -> Iterator[str]:
        return iter(self.tables)

    def __len__(self) -> int:
        return len(self.tables)

    def stored(self, name: str) -> StoredTable:
        if name not in self.tables:
            raise MissingTableError(f"There is no table {name} in {self.location}.")
        return self.tables[name]


class TableStore:
    """A location that jobs publish to. Defaults to a new path in the shared checkpoint folder."""

    def __init__(self, spark: SparkSession, location: str | None = None) -> None:
        self.spark = spark
        self.location = files.qualify_path(
            spark, location or new_scratch_path(spark, "output")
        )
        self._last_seen = 0

    def release_numbers(self) -> list[int]:
        manifest_names = files.list_names(
            self.spark, f"{self.location}/releases", "*.json"
        )
        return [int(name.removesuffix(".json")) for name in manifest_names]

    def latest(self) -> Snapshot:
        """Return the snapshot of the latest release."""
        # A long-running stream creates many releases, so list them only on the first call.
        release_number = self._last_seen or max(self.release_numbers(), default=0)
        while files.exists(self.spark, self._manifest_path(release_number + 1)):
            release_number += 1
        self._last_seen = release_number
        return self.release(release_number)

    def release(self, release_number: int) -> Snapshot:
        """Return the snapshot of a release. Release 0 holds any plain `<table>.parquet` tables."""
        if release_number == 0:
            return Snapshot(self.spark, self.location, tables=self._plain_tables())
        manifest = json.loads(
            files.read_text(self.spark, self._manifest_path(release_number))
        )
        tables = {
            name: self._from_entry(entry) for name, entry in manifest["tables"].items()
        }
        return Snapshot(
            self.spark, self.location, release_number, tables, manifest["notes"]
        )

    def write(
        self, name: str, df: DataFrame, label: str = UNPARTITIONED
    ) -> StoredTable:
        """Write a DataFrame to a new folder. Readers cannot see it until it is published."""
        folder = self._new_folder(name)
        df.write.parquet(folder)
        return StoredTable(df.schema, {label: folder})

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, StoredTable]:
        """Write multiple tables concurrently, without publishing them."""
        stored_tables = map_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )
        return dict(zip(tables, stored_tables))

    def write_parts(
        self, name: str, df: DataFrame, partition_column: str
    ) -> StoredTable:
        """Like `write`, but partition by a column whose values become the partition labels."""
        folder = self._new_folder(name)
        df.write.partitionBy(partition_column).parquet(folder)
        prefix = f"{partition_column}="
        subfolders = files.list_names(self.spark, folder, f"{prefix}*")
        partitions = {
            subfolder.removeprefix(prefix): f"{folder}/{subfolder}"
            for subfolder in subfolders
        }
        return StoredTable(df.drop(partition_column).schema, partitions)

    def publish(
        self,
        changed_tables: Mapping[str, StoredTable],
        base: Snapshot | None = None,
        **notes: Any,
    ) -> Snapshot:
        """Commit a new release containing the changed tables and all other tables of `base`.

        A job that derived its changes from a release should pass it as `base`. If another job has
        published since that release, this raises `ConcurrentUpdateError`.
        """
        base = self.latest() if base is None else base
        notes["published_at"] = datetime.now(timezone.utc).isoformat(timespec="seconds")
        release = replace(
            base,
            number=base.number + 1,
            tables={**base.tables, **changed_tables},
            notes=notes,
        )
        entries = {
            name: self._to_entry(table) for name, table in release.tables.items()
        }
        manifest = json.dumps({"notes": notes, "tables": entries}, indent=1)
        if not files.create_text_atomically(
            self.spark, self._manifest_path(release.number), manifest
        ):
            raise ConcurrentUpdateError(
                f"{self.location} changed after release {base.number}."
            )
        return release

    def unused_folders(self, releases_to_keep: int) -> list[str]:
        """List data folders that the most recent releases do not reference, for a cleanup job.

        This includes the unpublished output of running jobs, and folders that only a clone reads.
        """
        referenced_folders = {
            folder
            for release_number in self.release_numbers()[-releases_to_keep:]
            for table in self.release(release_number).tables.values()
            for partition_path in table.parts.values()
            for folder in (partition_path, partition_path.rpartition("/")[0])
        }
        root = f"{self.location}/data"
        all_folders = [
            f"{root}/{table}/{name}"
            for table in files.list_names(self.spark, root)
            for name in files.list_names(self.spark, f"{root}/{table}")
        ]
        return [folder for folder in all_folders if folder not in referenced_folders]

    def _plain_tables(self) -> dict[str, StoredTable]:
        parquet_names = files.list_names(self.spark, self.location, "*.parquet")
        return {
            name: StoredTable(
                schema, {UNPARTITIONED: f"{self.location}/{name}.parquet"}
            )
            for name, schema in DECLARED_SCHEMAS.items()
            if f"{name}.parquet" in parquet_names
        }

    def _new_folder(self, name: str) -> str:
        return f"{self.location}/data/{name}/{uuid4().hex}"

    def _manifest_path(self, release_number: int) -> str:
        return f"{self.location}/releases/{release_number:010d}.json"

    def _to_entry(self, table: StoredTable) -> dict:
        """Build a manifest entry. Paths inside the location are relative, so it can be moved."""
        partitions = _replace_path_prefix(table.parts, f"{self.location}/", "./")
        return {"parts": partitions, "schema": table.schema.jsonValue()}

    def _from_entry(self, entry: dict) -> StoredTable:
        partitions = _replace_path_prefix(entry["parts"], "./", f"{self.location}/")
        return StoredTable(StructType.fromJson(entry["schema"]), partitions)


def _replace_path_prefix(
    partitions: Mapping[str, str], old_prefix: str, new_prefix: str
) -> dict[str, str]:
    return {
        label: (
            new_prefix + folder.removeprefix(old_prefix)
            if folder.startswith(old_prefix)
            else folder
        )
        for label, folder in partitions.items()
    }
