"""Manifest-based table storage with atomic multi-table commits.

Data is never overwritten in place. A job writes plain Parquet to new folders, then commits a small
JSON manifest listing each table's current folders. Readers use the latest manifest, so they see a
consistent snapshot even if a writer is interrupted. The manifest also stores job metadata
(`notes`), such as which loads have been applied. Each store supports one writer at a time.
"""

from __future__ import annotations

import copy
import json
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import StoreError
from shelfcast.session import raised_setting
from shelfcast.sources.files import HadoopPath, UniqueFolder
from shelfcast.sources.scratch import create_scratch_dir

_MANIFESTS_DIR = "_manifests"
_DATA_DIR = "data"
_PARTITION_COLUMN = "part"

# Once a task has this many open writers (default 0), it sorts its remaining rows by partition.
MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

# Number of recent versions whose data is retained for in-flight readers.
MAX_RETAINED_VERSIONS = 4


@dataclass
class _OwnedFolderRegistry:
    """Tracks the folders this application created in a store. Only these may be cleaned up."""

    made: list[UniqueFolder] = field(default_factory=list)
    recently_used: deque[set[str]] = field(
        default_factory=lambda: deque(maxlen=MAX_RETAINED_VERSIONS)
    )

    def remove_outdated(self, active_folders: set[str]) -> None:
        """Record a new version's folders and delete owned folders no retained version references."""
        self.recently_used.append(active_folders)
        retained_folders = set().union(*self.recently_used)
        for folder in [
            folder for folder in self.made if folder.name not in retained_folders
        ]:
            folder.remove()
            self.made.remove(folder)


_own_folders: defaultdict[str, _OwnedFolderRegistry] = defaultdict(_OwnedFolderRegistry)


class TableStore:
    """A versioned collection of tables under one root directory."""

    def __init__(self, spark: SparkSession, root_dir: str | None = None):
        """Open the store at `root_dir`, defaulting to a scratch directory deleted on exit."""
        self.spark = spark
        self.root = HadoopPath(spark, root_dir or create_scratch_dir(spark, "tables"))
        manifests_dir = self.root / _MANIFESTS_DIR
        manifest_names = [
            name for name in manifests_dir.names() if name.endswith(".json")
        ]
        self._manifest = {"version": 0, "notes": {}, "tables": {}}
        if manifest_names:
            self._manifest = json.loads(
                (manifests_dir / manifest_names[-1]).read_text()
            )
        self._own = _own_folders[self.root.path] if root_dir else _OwnedFolderRegistry()

    @property
    def notes(self) -> Mapping:
        """The job metadata committed with the current version."""
        return self._manifest["notes"]

    def __contains__(self, name: str) -> bool:
        return name in self._manifest["tables"]

    def paths(self, name: str, partitions: Iterable | None = None) -> list[str]:
        """Return a table's data paths, optionally limited to `partitions`."""
        folders = self._entry(name)["folders"]
        selected_keys = (
            folders
            if partitions is None
            else [str(partition) for partition in partitions]
        )
        return [
            f"{self.root.path}/{folders[key]['path']}"
            for key in selected_keys
            if key in folders
        ]

    def read(self, name: str, partitions: Iterable | None = None) -> DataFrame:
        """Read a table with its stored schema, optionally limited to `partitions`."""
        schema = self._entry(name)["schema"]
        paths = self.paths(name, partitions)
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def is_complete(self, name: str) -> bool:
        """Return whether a table is committed and its folders still match their recorded sizes."""
        if name not in self:
            return False
        folders = self._entry(name)["folders"].values()
        expected_sizes = [
            (self.root / folder["path"], folder["bytes"]) for folder in folders
        ]
        return all(
            folder.exists() and folder.size() == size for folder, size in expected_sizes
        )

    def unused_folders(self) -> list[str]:
        """List folders orphaned by overwrites or interrupted runs, which their owner may delete."""
        active_folders = self._used_folders()
        names = [name for name in self.root.names() if name.startswith(f"{_DATA_DIR}-")]
        return [
            f"{self.root.path}/{name}" for name in names if name not in active_folders
        ]

    @contextmanager
    def update(self, **notes) -> Iterator[StoreTransaction]:
        """Open a transaction that atomically commits its writes and `notes` if the block succeeds."""
        transaction = StoreTransaction(
            self, copy.deepcopy(self._manifest["tables"]), {**self.notes, **notes}
        )
        yield transaction
        version = self._manifest["version"] + 1
        manifest = {
            "version": version,
            "notes": transaction.notes,
            "tables": transaction.tables,
        }
        try:
            (self.root / f"{_MANIFESTS_DIR}/{version:010d}.json").create_text(
                json.dumps(manifest)
            )
        except FileExistsError as error:
            raise StoreError(
                f"another job changed {self.root.path} in the meantime"
            ) from error
        self._manifest = manifest
        self._own.made += transaction.new_folders
        self._own.remove_outdated(self._used_folders())

    def _entry(self, name: str) -> dict:
        if name not in self:
            raise StoreError(
                f"{self.root.path} has no completely written table {name!r}"
            )
        return self._manifest["tables"][name]

    def _used_folders(self) -> set[str]:
        tables = self._manifest["tables"].values()
        return {
            f["path"].split("/")[0]
            for table in tables
            for f in table["folders"].values()
        }


class StoreTransaction:
    """A set of staged writes that are invisible to readers until committed."""

    def __init__(self, store: TableStore, tables: dict, notes: dict):
        self.store = store
        self.tables = tables
        self.notes = notes
        self.new_folders: list[UniqueFolder] = []

    def declare(self, name: str, like: DataFrame) -> None:
        """Register a table with the schema of `like`, without writing any rows."""
        self._folders(name, like)

    def replace(self, name: str, rows: DataFrame) -> None:
        """Overwrite a table with `rows`."""
        self.tables.pop(name, None)
        self.append(name, rows)

    def append(self, name: str, rows: DataFrame) -> None:
        """Append `rows` to a table."""
        folder = self._new_folder()
        rows.write.parquet(folder.path)
        self._folders(name, rows)[folder.name] = self._describe(folder.name)

    def replace_parts(
        self, name: str, rows: DataFrame, partition_expr: str, replaced: Iterable = ()
    ) -> None:
        """Drop the `replaced` partitions and overwrite those in `rows`, keyed by `partition_expr`."""
        folders = self._folders(name, rows)
        for partition in replaced:
            folders.pop(str(partition), None)
        partitioned_df = rows.selectExpr(
            "*", f"{partition_expr} AS {_PARTITION_COLUMN}"
        )
        if rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            partitioned_df = partitioned_df.hint("rebalance", _PARTITION_COLUMN)
        folders.update(self._write_parts(partitioned_df))

    def split(
        self,
        rows: DataFrame,
        route_expr: str,
        tables: Mapping[str, Sequence[str]],
        append: bool = False,
    ) -> None:
        """Write `rows` to multiple tables in a single pass.

        `route_expr` gives each row's destination table, and `tables` maps table names to columns.
        Each task keeps one writer open per table to avoid buffering or sorting rows.
        """
        with raised_setting(rows.sparkSession, MAX_FILE_WRITERS_KEY, len(tables) + 1):
            partitions = self._write_parts(
                rows.selectExpr("*", f"{route_expr} AS {_PARTITION_COLUMN}")
            )
        for name, columns in tables.items():
            if not append:
                self.tables.pop(name, None)
            folders = self._folders(name, rows.select(*columns))
            if name in partitions:
                folders[partitions[name]["path"]] = partitions[name]

    def fold_in(self, name: str, source_table: str) -> None:
        """Convert `source_table`, just written by `split`, into a partition of table `name`."""
        for folder in self.tables.pop(source_table)["folders"].values():
            self.tables[name]["folders"][source_table] = folder

    @contextmanager
    def replace_files(self, name: str) -> Iterator[str]:
        """Yield a new path for replacing an artifact other than a Parquet table, such as a model."""
        folder = self._new_folder()
        yield folder.path
        self.tables[name] = {"folders": {folder.name: self._describe(folder.name)}}

    def _write_parts(self, rows: DataFrame) -> dict[str, dict]:
        folder = self._new_folder()
        rows.write.partitionBy(_PARTITION_COLUMN).parquet(folder.path)
        names = [
            name for name in folder.names() if name.startswith(f"{_PARTITION_COLUMN}=")
        ]
        return {
            name.partition("=")[2]: self._describe(f"{folder.name}/{name}")
            for name in names
        }

    def _new_folder(self) -> UniqueFolder:
        folder = self.store.root.new_subfolder(_DATA_DIR)
        self.new_folders.append(folder)
        return folder

    def _folders(self, name: str, rows: DataFrame) -> dict[str, dict]:
        entry = self.tables.setdefault(name, {"folders": {}})
        entry["schema"] = ", ".join(
            f"`{column}` {dtype}" for column, dtype in rows.dtypes
        )
        return entry["folders"]

    def _describe(self, path: str) -> dict:
        return {"path": path, "bytes": (self.store.root / path).size()}
