"""Parquet tables with exactly-once writes keyed by batch ID.

Each batch is written to a new folder and committed with a marker file. Nothing is renamed or
overwritten, so readers never see a partial batch even if the writer crashes, on either a file
system or an object store. A table supports only one writer at a time.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tonemill import files
from tonemill.operators.groups import latest_per_key
from tonemill.operators.small_tables import from_records, try_collect_at_most

# Tiered compaction merges this many folders that each span the same number of batches, so n batches
# leave O(log n) folders to read and each row is rewritten O(log n) times.
FOLDERS_PER_COMPACTION = 8

# How long a superseded folder is retained for in-flight reads.
READER_GRACE_SECONDS = 15 * 60

_MAX_LISTED_VALUES = 1_000
_BATCHES = "batches"
_FOLDER_NAME = re.compile(rf"{_BATCHES}=(\d+)-(\d+)-[0-9a-f]+(?:-(\d+))?")


class _FolderTable(NamedTuple):
    first: int
    last: int
    revision: int
    path: str


class BatchTable:
    """A table to which batches are appended."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.partition_by = list(partition_by)
        self._own_folders: set[_FolderTable] = set()
        self._rewritten_at: dict[_FolderTable, float] = {}

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self._rows(self._folders())

    def read_near(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Read a superset of the stored rows that match ``rows`` on ``columns``.

        Partition columns among ``columns`` are used for partition pruning.
        """
        folders = self._folders()
        df = self._rows(folders)
        if not folders:
            return df
        keys_df = rows.select(*columns).distinct()
        collected_keys = try_collect_at_most(keys_df, _MAX_LISTED_VALUES)
        for name in columns:
            if collected_keys is None:
                min_value, max_value = keys_df.agg(F.min(name), F.max(name)).first()
                df = df.where(col(name).between(min_value, max_value))
            else:
                df = df.where(col(name).isin({row[name] for row in collected_keys}))
        return df

    def superseded_folders(self) -> list[str]:
        """List superseded folders, which are safe to delete once no reader is using them.

        A writer only deletes folders that it created, so earlier runs leave some behind.
        """
        active = self._folders()
        covered = (f for f in self._listed() if active and f.last <= active[-1].last)
        paths = (folder.path for folder in covered if folder not in active)
        return sorted(path for path in paths if files.is_committed(self.spark, path))

    def write(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Write a batch, by default under the next batch ID. Replayed batch IDs are skipped."""
        folders = self._folders()
        next_id = folders[-1].last + 1 if folders else 0
        if batch_id is None:
            batch_id = next_id
        if batch_id < next_id:
            # A stream only restores its state for a replayed batch if the rows are consumed.
            rows.count()
            return
        self._compact([*folders, self._commit(rows, batch_id, batch_id)])

    def keep_only(self, condition: Column) -> None:
        """Delete rows that fail ``condition``, which must evaluate the same for all row versions.

        Only folders containing such rows are rewritten. Superseded folders created by this writer
        are deleted immediately, so in-flight reads must be restarted.
        """
        for folder in self._folders():
            rows = self._rows([folder])
            if not rows.where(~condition.eqNullSafe(True)).isEmpty():
                self._rewrite([folder], rows.where(condition))
        self._remove_own_rewritten_folders(grace_seconds=0)

    def _folders(self) -> list[_FolderTable]:
        """Return the committed folders that cover every batch exactly once, oldest first."""
        active: list[_FolderTable] = []
        for folder in sorted(
            self._listed(), key=lambda f: (f.first, -f.last, -f.revision)
        ):
            is_superseded = active and folder.first <= active[-1].last
            if not is_superseded and files.is_committed(self.spark, folder.path):
                active.append(folder)
        return active

    def _listed(self) -> list[_FolderTable]:
        matches = map(
            _FOLDER_NAME.fullmatch, files.list_child_names(self.spark, self.path)
        )
        return [
            _FolderTable(*map(int, m.groups("0")), f"{self.path}/{m[0]}")
            for m in matches
            if m
        ]

    def _rows(self, folders: Sequence[_FolderTable]) -> DataFrame:
        if not folders:
            return from_records(self.spark, [], self.schema)
        reader = self.spark.read.schema(f"{self.schema}, {_BATCHES} string")
        rows = reader.option("basePath", self.path).parquet(
            *(folder.path for folder in folders)
        )
        return (self._combine(rows) if len(folders) > 1 else rows).select(*self.columns)

    def _combine(self, rows: DataFrame) -> DataFrame:
        """Merge rows read from multiple folders. The base implementation keeps all rows."""
        return rows

    def _commit(self, rows: DataFrame, first_id: int, last_id: int) -> _FolderTable:
        # Among folders with the same batch range, the highest revision takes precedence.
        same_range = (
            folder for folder in self._listed() if folder[:2] == (first_id, last_id)
        )
        revision = max((folder.revision + 1 for folder in same_range), default=0)
        name = (
            f"{_BATCHES}={first_id:012d}-{last_id:012d}-{uuid.uuid4().hex}-{revision}"
        )
        folder = _FolderTable(first_id, last_id, revision, f"{self.path}/{name}")
        rows.select(*self.columns).write.partitionBy(*self.partition_by).parquet(
            folder.path
        )
        files.commit(self.spark, folder.path)
        self._own_folders.add(folder)
        return folder

    def _compact(self, folders: list[_FolderTable]) -> None:
        while len(folders) >= FOLDERS_PER_COMPACTION:
            latest = folders[-FOLDERS_PER_COMPACTION:]
            if latest[0].last - latest[0].first > latest[-1].last - latest[-1].first:
                break
            folders[-FOLDERS_PER_COMPACTION:] = [
                self._rewrite(latest, self._rows(latest))
            ]
        self._remove_own_rewritten_folders(READER_GRACE_SECONDS)

    def _rewrite(
        self, folders: Sequence[_FolderTable], rows: DataFrame
    ) -> _FolderTable:
        merged = self._commit(rows, folders[0].first, folders[-1].last)
        for folder in self._own_folders.intersection(folders):
            self._rewritten_at[folder] = time.monotonic()
        return merged

    def _remove_own_rewritten_folders(self, grace_seconds: float) -> None:
        """Delete this writer's superseded folders once their grace period has expired.

        Superseded folders from earlier runs are ignored on read but never deleted.
        """
        for folder, rewritten_at in list(self._rewritten_at.items()):
            if time.monotonic() - rewritten_at >= grace_seconds:
                files.remove_folder(self.spark, folder.path)
                self._own_folders.remove(folder)
                del self._rewritten_at[folder]


class KeyedTable(BatchTable):
    """A merge-on-read table with one row per key, updated by batch upserts.

    Write cost depends only on batch size, since row versions are deduplicated on read and during
    compaction. The version with the highest ``newest_by`` is kept, with ties going to the latest
    batch. Deletes are stored as tombstones, so they also suppress older versions that arrive late.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        newest_by: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, partition_by)
        self.key = list(key)
        self.newest_by = list(newest_by)

    def write(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Upsert a batch. Keys must be unique within the batch unless ``newest_by`` is set."""
        if self.newest_by:
            rows = latest_per_key(rows.select(*self.columns), self.key, self.newest_by)
        super().write(rows, batch_id)

    def _combine(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, self.key, [*self.newest_by, _BATCHES])
