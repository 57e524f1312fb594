"""Versioned Parquet tables backed by immutable snapshots."""

import json
import uuid
from collections.abc import Callable, Mapping
from contextlib import suppress
from functools import partial
from itertools import count
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt.session import run_concurrently
from forecourt.sources import filesystem

# `merge_appends` compacts this many folders of one tier into a single folder of the next.
FOLDERS_PER_MERGE = 32

# Maximum number of commit attempts before `update` fails on a write conflict.
MAX_ATTEMPTS = 10


class ChangeSet(NamedTuple):
    """The table changes in one transaction, matching the arguments of `commit`."""

    replace: Mapping[str, DataFrame] | None = None
    append: Mapping[str, DataFrame] | None = None
    notes: Mapping[str, Any] | None = None


class SnapshotStore:
    """A set of tables under `root` with atomic multi-table commits and optimistic concurrency control.

    Every write goes to a new folder. A versioned manifest, published last, lists the folders that make up
    each table, so a job that fails before then leaves the previous snapshot current. Publishing raises
    `FileExistsError` if another job has changed one of the same tables since this instance was last refreshed.
    """

    def __init__(
        self, spark: SparkSession, root: str, schemas: Mapping[str, StructType]
    ) -> None:
        self.spark = spark
        self.root = root
        self.schemas = schemas
        self.version, self.folders, self.notes = 0, {}, {}
        self.refresh()

    def refresh(self) -> None:
        """Load the latest snapshot."""
        if (
            version := filesystem.find_last_file_number(
                self.spark, f"{self.root}/versions", self.version
            )
        ) > self.version:
            snapshot = json.loads(
                filesystem.read_text(self.spark, self._version_path(version))
            )
            self.version, self.folders, self.notes = (
                version,
                snapshot["folders"],
                snapshot["notes"],
            )

    def _version_path(self, version: int) -> str:
        return filesystem.numbered_file_path(f"{self.root}/versions", version)

    def _new_folder(self, name: str, tier: int = 0) -> str:
        return filesystem.qualify_path(
            self.spark,
            f"{self.root}/{name}/{self.version + 1}-{uuid.uuid4().hex}-tier{tier}",
        )

    def _publish(
        self, folders: Mapping[str, list[str]], notes: Mapping[str, Any]
    ) -> None:
        base_folders = self.folders
        while all(self.folders.get(name) == base_folders.get(name) for name in folders):
            snapshot = {
                "folders": self.folders | dict(folders),
                "notes": self.notes | dict(notes),
            }
            with suppress(FileExistsError):
                filesystem.publish_text(
                    self.spark,
                    self._version_path(self.version + 1),
                    json.dumps(snapshot),
                )
                self.version, self.folders, self.notes = (
                    self.version + 1,
                    snapshot["folders"],
                    snapshot["notes"],
                )
                return
            self.refresh()
        raise FileExistsError(
            f"Another job has changed one of {list(folders)} in {self.root}."
        )

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schemas[name]).parquet(*folders)

    def start_from(self, paths: Mapping[str, str]) -> None:
        """Seed the store from existing tables if it has no snapshot yet. They are read in place and never modified."""
        if not self.version:
            with suppress(FileExistsError):
                self._publish(
                    {
                        name: [filesystem.qualify_path(self.spark, path)]
                        for name, path in paths.items()
                    },
                    {},
                )

    def read(self, name: str) -> DataFrame:
        """Read a table as of the current snapshot. The result is empty if the table was never written."""
        return self._read(name, self.folders.get(name, []))

    def read_last_write(self, name: str) -> DataFrame:
        """Read only the rows from the most recent write to a table."""
        return self._read(name, self.folders.get(name, [])[-1:])

    def commit(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Commit table replacements, appends and metadata (`notes`) as a single new snapshot."""
        replace, append = dict(replace or {}), dict(append or {})
        paths = {name: self._new_folder(name) for name in replace | append}
        writers = {
            name: df.select(self.schemas[name].names).write
            for name, df in (replace | append).items()
        }
        run_concurrently(
            self.spark,
            [partial(writer.parquet, paths[name]) for name, writer in writers.items()],
        )
        existing_folders = {name: self.folders.get(name, []) for name in append}
        self._publish(
            {
                name: [*existing_folders.get(name, []), path]
                for name, path in paths.items()
            },
            notes or {},
        )

    def update(self, build_changes: Callable[[], ChangeSet]) -> None:
        """Call `build_changes` against the latest snapshot and commit the result, retrying both on a write conflict."""
        for _ in range(MAX_ATTEMPTS - 1):
            self.refresh()
            with suppress(FileExistsError):
                return self.commit(*build_changes())
        return self.commit(*build_changes())

    def merge_appends(self) -> None:
        """Run tiered compaction to limit folder counts in long-running streams. A row is rewritten once per tier."""
        for name in list(self.folders):
            for tier in count():
                tier_folders = [
                    path
                    for path in self.folders[name][1:]
                    if path.endswith(f"-tier{tier}")
                ]
                if len(tier_folders) < FOLDERS_PER_MERGE:
                    break
                merged_folder = self._new_folder(name, tier + 1)
                self._read(name, tier_folders).write.parquet(merged_folder)
                with suppress(FileExistsError):
                    self._publish(
                        {
                            name: [
                                *(
                                    path
                                    for path in self.folders[name]
                                    if path not in tier_folders
                                ),
                                merged_folder,
                            ]
                        },
                        {},
                    )
