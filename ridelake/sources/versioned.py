"""A Parquet table with atomic, versioned commits."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from ridelake.sources.folders import Folder

_PART = "part"


class VersionedTable:
    """A single-writer table that supports atomic merges on plain file storage.

    A commit writes new files alongside the existing ones, then publishes a manifest of the
    directories in each partition. Readers use the latest manifest, so an interrupted commit leaves
    the table unchanged, and a commit only rewrites the partitions it changes. The caller assigns
    integer partition IDs, typically by day.

    Files that this instance wrote and later replaced are deleted after ``grace_commits`` further
    commits, which gives readers time to finish. Files written by earlier runs are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        grace_commits: int = 4,
    ):
        self._spark = spark
        self._grace_commits = grace_commits
        self._own_folders_last_used: dict[str, int] = {}
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._data = Folder(spark, f"{root}/data")
        self._commits = Folder(spark, f"{root}/commits")
        self.version, self._folders = self._latest_commit()

    @property
    def partitions(self) -> set[int]:
        """The IDs of the non-empty partitions."""
        return set(self._folders)

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read committed rows from the given partitions, or from all partitions by default."""
        partition_ids = (
            self.partitions if partitions is None else self.partitions & set(partitions)
        )
        paths = [
            f"{self._data.path}/{name}"
            for partition_id in partition_ids
            for name in self._folders[partition_id]
        ]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def commit(
        self,
        rows: DataFrame,
        partition_expr: Column,
        replacing: Iterable[int] = (),
        version: int | None = None,
    ) -> None:
        """Atomically drop the partitions in ``replacing`` and append ``rows``.

        A ``version`` that is already committed is skipped, which makes batch replays idempotent.
        """
        commit_version = self.version + 1 if version is None else version
        if commit_version <= self.version:
            return
        attempt_id = f"{commit_version}-{uuid.uuid4().hex}"
        attempt_dir = self._data.child(attempt_id)
        partitioned_df = rows.select(*self._schema.names, partition_expr.alias(_PART))
        partitioned_df.hint("rebalance", _PART).write.partitionBy(_PART).parquet(
            attempt_dir.path
        )

        manifest = {
            partition_id: self._folders[partition_id]
            for partition_id in self.partitions - set(replacing)
        }
        for name in attempt_dir.names():
            if name.startswith(f"{_PART}="):
                partition_id = int(name.removeprefix(f"{_PART}="))
                manifest[partition_id] = [
                    *manifest.get(partition_id, ()),
                    f"{attempt_id}/{name}",
                ]
                self._own_folders_last_used[f"{attempt_id}/{name}"] = commit_version
        try:
            self._commits.publish_text(str(commit_version), json.dumps(manifest))
            self.version, self._folders = commit_version, manifest
        except FileExistsError:
            if version is None:
                raise
            # An interrupted run already committed this batch, so reload the latest manifest.
            self.version, self._folders = self._latest_commit()
        self._expire_own_folders()

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``, which may be derived from the table itself."""
        self.commit(rows, lit(0), replacing=self.partitions)

    def superseded_folders(self) -> list[str]:
        """List data directories not referenced by the latest commit, for a retention policy to expire."""
        active_folders = self._folders_in_use()
        return [
            f"{self._data.path}/{attempt_id}/{name}"
            for attempt_id in self._data.names()
            if int(attempt_id.split("-")[0]) <= self.version
            for name in self._data.child(attempt_id).names()
            if name.startswith(f"{_PART}=")
            and f"{attempt_id}/{name}" not in active_folders
        ]

    def _folders_in_use(self) -> set[str]:
        return {name for folders in self._folders.values() for name in folders}

    def _expire_own_folders(self) -> None:
        active_folders = self._folders_in_use()
        for name, last_used_version in list(self._own_folders_last_used.items()):
            if name in active_folders:
                self._own_folders_last_used[name] = self.version
            elif self.version - last_used_version > self._grace_commits:
                self._data.child(name).remove()
                del self._own_folders_last_used[name]

    def _latest_commit(self) -> tuple[int, dict[int, list[str]]]:
        version = max(map(int, filter(str.isdigit, self._commits.names())), default=-1)
        manifest = (
            json.loads(self._commits.read_text(str(version))) if version >= 0 else {}
        )
        return version, {
            int(partition_id): folders for partition_id, folders in manifest.items()
        }
