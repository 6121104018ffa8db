"""Versioned output folders with atomic commits, so an interrupted job cannot corrupt them."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trialmill.storage.filesystem import SharedPath
from trialmill.storage.scratch import new_scratch_path

_log = logging.getLogger(__name__)

# A Parquet page is the smallest readable unit, so small pages make lookups on a sorted key cheap.
_PAGE_ROWS = 2000


class Snapshot:
    """A set of named Parquet tables at a single version."""

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, dict]):
        self._spark = spark
        self._root = root
        self.tables = dict(tables)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def folders(self, name: str) -> list[str]:
        """Return a table's data folders: the last full write followed by subsequent appends."""
        if name not in self:
            raise FileNotFoundError(f"No '{name}' has been published in {self._root}")
        return [f"{self._root}/{folder}" for folder in self.tables[name]["folders"]]

    def read(self, name: str, folder_slice: slice = slice(None)) -> DataFrame:
        """Read a table, optionally restricted to a slice of its ``folders``."""
        folders = self.folders(name)[folder_slice]
        schema = StructType.fromJson(self.tables[name]["schema"])
        return self._spark.read.schema(schema).parquet(*folders)

    def sizes(self, name: str) -> list[int]:
        return [SharedPath(self._spark, folder).size() for folder in self.folders(name)]


class Draft(Snapshot):
    """An uncommitted version with read-your-writes semantics."""

    def create(self, name: str, schema: StructType) -> None:
        self.tables[name] = {"schema": schema.jsonValue(), "folders": []}

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        self._write(name, df, [], partition_by)

    def append(
        self, name: str, df: DataFrame, retained_slice: slice = slice(None)
    ) -> None:
        """Append rows to a table, keeping only the existing ``folders`` in ``retained_slice``."""
        self._write(
            name,
            df,
            self.tables[name]["folders"][retained_slice] if name in self else [],
            (),
        )

    def copy(self, name: str, new_name: str) -> None:
        """Shallow-clone a table's current state under a new name, without copying data files."""
        self.tables[new_name] = self.tables[name]

    def attach(self, name: str) -> str:
        """Register a new folder for a non-table artifact, such as a model, and return its path."""
        self.tables[name] = {"folders": [f"{name}/{uuid.uuid4().hex}"]}
        return self.folders(name)[0]

    def _write(
        self,
        name: str,
        df: DataFrame,
        retained_folders: list[str],
        partition_by: Sequence[str],
    ) -> None:
        folder = f"{name}/{uuid.uuid4().hex}"
        writer = df.write.option("parquet.page.row.count.limit", _PAGE_ROWS)
        writer.partitionBy(*partition_by).parquet(f"{self._root}/{folder}")
        self.tables[name] = {
            "schema": df.schema.jsonValue(),
            "folders": [*retained_folders, folder],
        }


class VersionedFolder:
    """Parquet tables that are committed together atomically. Supports one writer at a time.

    Data is always written to new subfolders, and a version is committed by writing the manifest
    that lists them. Nothing is overwritten or deleted, so readers of older versions are unaffected.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = str(path)
        self._listings = SharedPath(spark, self.path) / "_versions"

    def versions(self) -> list[int]:
        names = self._listings.names()
        return sorted(
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        )

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of the given version, defaulting to the latest. Version 0 is empty."""
        if version is None:
            version = max(self.versions(), default=0)
        tables = json.loads(self._listing(version).read_text()) if version else {}
        return Snapshot(self._spark, self.path, tables)

    def read(self, name: str) -> DataFrame:
        """Read a table at the latest version."""
        return self.snapshot().read(name)

    @contextmanager
    def next_version(self) -> Iterator[Draft]:
        """Yield a draft of the next version and commit it atomically if the block succeeds."""
        latest_version = max(self.versions(), default=0)
        draft = Draft(self._spark, self.path, self.snapshot(latest_version).tables)
        yield draft
        self._listing(latest_version + 1).create_text(json.dumps(draft.tables))
        _log.info("Published version %d of %s", latest_version + 1, self.path)

    def create_missing(self, schemas: Mapping[str, StructType]) -> None:
        """Create and commit an empty table for each entry in ``schemas`` that does not exist."""
        missing = schemas.keys() - self.snapshot().tables.keys()
        if missing:
            with self.next_version() as draft:
                for name in missing:
                    draft.create(name, schemas[name])

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table in a new version and return the stored result."""
        with self.next_version() as draft:
            draft.replace(name, df)
        return draft.read(name)

    def unused_folders(self) -> list[str]:
        """List folders the latest version does not reference. Expire only when no job is writing."""
        latest_snapshot = self.snapshot()
        root = SharedPath(self._spark, self.path)
        existing, referenced = set(), set()
        for name in latest_snapshot.tables:
            existing.update(
                f"{self.path}/{name}/{folder}" for folder in (root / name).names()
            )
            referenced.update(latest_snapshot.folders(name))
        return sorted(existing - referenced)

    def _listing(self, version: int) -> SharedPath:
        return self._listings / f"{version:010d}.json"


def get_output_folder(spark: SparkSession, path: str | None) -> VersionedFolder:
    """Return the folder at ``path``, defaulting to a temporary one deleted on application exit."""
    return VersionedFolder(spark, path or new_scratch_path(spark, "output"))
