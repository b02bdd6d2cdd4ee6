"""Versioned Parquet tables and report directories with atomic commits.

Overwriting a directory in place destroys the old data before the new data is complete. Instead,
every write goes to a new `version=N` directory, which a small commit file then makes current. A
failed job leaves the old data intact, a rerun creates no duplicates, and a job can read the table
it overwrites. Nothing is ever deleted: `obsolete_paths` lists the versions that an operator can
safely remove. Each table supports only one writer at a time.
"""

from __future__ import annotations

import bisect
import contextlib
import functools
import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedsieve.functions.logic import all_of
from feedsieve.paths import HadoopPath
from feedsieve.session import run_concurrently, new_scratch_path

# A table commit records the `live` versions and their `sizes`, the merge `key` on which newer
# versions supersede older ones, and the ID of the last applied micro-batch.
_EMPTY_COMMIT = {"live": [], "sizes": [], "key": [], "batch_id": -1}

# A version is compacted once newer versions total more than this multiple of its size, which
# bounds write amplification. MAX_LIVE_VERSIONS bounds how many versions a reader has to open.
_COMPACTION_GROWTH_FACTOR = 4
MAX_LIVE_VERSIONS = 12

# Session config key that holds a JSON mapping of temp view names to table paths.
_VIEWS_SETTING = "spark.feedsieve.views"


class VersionedFolder:
    """A directory of numbered versions, where the latest committed version is current."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._keys_root = f"{root}/_changed_keys"

    def last_commit(self) -> dict | None:
        """Return the latest commit, skipping any left by an incomplete `Warehouse.commit`."""
        for commit_no in range(self._commit_count(), 0, -1):
            commit = json.loads(self._commit_file(commit_no).read_text())
            marker_path = commit.pop("seal", None)
            if (
                not marker_path
                or HadoopPath(self.spark, f"{self.root}/{marker_path}").exists()
            ):
                return commit
        return None

    def exists(self) -> bool:
        return self.last_commit() is not None

    def current_path(self) -> str:
        return _version_path(self.root, self._required_commit()["version"])

    def has_label(self, label: str | None) -> bool:
        """Return whether the current version was committed with this label."""
        return label is not None and (self.last_commit() or {}).get("label") == label

    def obsolete_paths(self) -> list[str]:
        """List the older versions and failed writes that the latest commit does not reference."""
        commit = self.last_commit() or {"version": 0}
        unused = sorted(
            set(range(1, commit["version"])).difference(commit.get("live", ()))
        )
        paths = [
            _version_path(root, v)
            for root in (self.root, self._keys_root)
            for v in unused
        ]
        return [path for path in paths if HadoopPath(self.spark, path).exists()]

    @contextlib.contextmanager
    def new_version(self, label: str | None = None) -> Iterator[str]:
        """Yield the output path for a new version, and commit it if the block succeeds."""
        version = self._next_version()
        yield _version_path(self.root, version)
        self._commit({"version": version, "label": label})

    def _required_commit(self) -> dict:
        commit = self.last_commit()
        if commit is None:
            raise FileNotFoundError(f"nothing has been written to {self.root}")
        return commit

    def _next_version(self) -> int:
        version = (self.last_commit() or {"version": 0})["version"] + 1
        while HadoopPath(self.spark, _version_path(self.root, version)).exists():
            version += 1
        return version

    def _commit_count(self) -> int:
        """Count commits by exponential search. Numbers are contiguous, so no listing is needed."""
        upper_bound = 1
        while self._commit_file(upper_bound).exists():
            upper_bound *= 2
        numbers = range(upper_bound // 2 + 1, upper_bound)
        offset = bisect.bisect_left(
            numbers, True, key=lambda n: not self._commit_file(n).exists()
        )
        return upper_bound // 2 + offset

    def _commit_file(self, commit_no: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.root}/_commits/{commit_no:09d}.json")

    def _commit(self, commit: dict) -> None:
        self._commit_file(self._commit_count() + 1).write_text(json.dumps(commit))


class PendingVersion(NamedTuple):
    """A table version that has been written but not yet committed."""

    table: StoredTable
    commit: dict

    def read(self) -> DataFrame:
        return self.table._rows(self.commit, self.commit["live"])


class StoredTable(VersionedFolder):
    """A merge-on-read Parquet table that supports overwrite, append and upsert by key.

    A merge writes only the changed rows and their keys, and `read` filters out the superseded
    rows. Small versions are compacted into larger ones as they accumulate. Writes with a
    `batch_id` are idempotent: replaying a micro-batch leaves the table unchanged.
    """

    def read(self) -> DataFrame:
        commit = self._required_commit()
        return self._rows(commit, commit["live"])

    def show_as(self, view_name: str) -> None:
        """Register the table as a temp view that is refreshed after each write in this session."""
        self.spark.conf.set(
            _VIEWS_SETTING, json.dumps(self._views() | {view_name: self.root})
        )
        self.spark.catalog.dropTempView(view_name)
        if self.exists():
            self._refresh_views()

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table with `rows` and return its new contents."""
        self._commit(self.draft(rows, partition_by).commit)
        self._refresh_views()
        return self.read()

    def draft(
        self, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> PendingVersion:
        """Stage `rows` as a full overwrite, to be committed by `Warehouse.commit`."""
        return self._as_whole_content(self._write(rows, partition_by))

    def has_applied(self, batch_id: int) -> bool:
        return batch_id <= (self.last_commit() or _EMPTY_COMMIT)["batch_id"]

    def append(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.merge(rows, key=(), partition_by=partition_by, batch_id=batch_id)

    def merge(
        self,
        rows: DataFrame,
        key: Sequence[str],
        *,
        removed: DataFrame | None = None,
        partition_by: Sequence[str] = (),
        batch_id: int | None = None,
    ) -> None:
        """Upsert `rows`, replacing all existing rows with the same key.

        Keys need not be unique. Existing rows whose key is in `removed` are also deleted.
        """
        if batch_id is not None and self.has_applied(batch_id):
            # Force evaluation: a streaming query only saves its state when the batch is computed.
            rows.write.format("noop").mode("append").save()
            return
        previous = self.last_commit() or _EMPTY_COMMIT
        if len(previous["live"]) > 1 and previous["key"] != list(key):
            raise ValueError(f"compact {self.root} before merging by another key")
        commit = self._after(
            previous, len(previous["live"]), self._write(rows, partition_by)
        )
        commit |= {"key": list(key)} | (
            {} if batch_id is None else {"batch_id": batch_id}
        )
        if key and previous["live"]:
            keys = self._scan(self.root, [commit["version"]], rows.schema).select(*key)
            self._write_keys(
                commit, keys if removed is None else keys.union(removed.select(*key))
            )
        self._commit(commit)
        if (num_retained := _versions_to_keep(commit["sizes"])) is not None:
            self._fold(commit, num_retained)
        self._refresh_views()

    def compact(self) -> None:
        """Compact the table into a single version that any Parquet reader can read."""
        self._fold(self._required_commit(), kept=0)
        self._refresh_views()

    def _fold(self, commit: dict, kept: int) -> None:
        """Compact all live versions except the oldest `kept` into a single version."""
        versions = commit["live"][kept:]
        partition_by = commit["partition_by"]
        df = self._rows(commit, versions)
        output_df = df.hint("rebalance", *partition_by) if partition_by else df
        commit = self._after(commit, kept, self._write(output_df, partition_by))
        if kept and commit["key"]:
            key_schema = df.select(*commit["key"]).schema
            keys = self._scan(self._keys_root, versions, key_schema)
            self._write_keys(commit, keys.drop("version"))
        self._commit(commit)

    def _rows(self, commit: dict, versions: Sequence[int]) -> DataFrame:
        schema = StructType.fromJson(commit["schema"])
        key = commit["key"]
        df = self._scan(self.root, versions, schema)
        if key and len(versions) > 1:
            changed_keys = self._scan(
                self._keys_root, versions[1:], df.select(*key).schema
            )
            key_match = all_of(df[name].eqNullSafe(changed_keys[name]) for name in key)
            df = df.join(
                changed_keys,
                key_match & (df.version < changed_keys.version),
                "left_anti",
            )
        return df.select(*schema.names)

    def _write(self, rows: DataFrame, partition_by: Sequence[str]) -> dict:
        version = self._next_version()
        partition_by = list(partition_by)
        rows.write.parquet(_version_path(self.root, version), partitionBy=partition_by)
        return {
            "version": version,
            "schema": rows.schema.jsonValue(),
            "partition_by": partition_by,
        }

    def _write_keys(self, commit: dict, keys: DataFrame) -> None:
        keys.distinct().write.parquet(_version_path(self._keys_root, commit["version"]))

    def _adopt(self, folder: str, schema: StructType) -> PendingVersion:
        """Move newly staged data into a pending version. `folder` is absent if it has no rows."""
        version = self._next_version()
        HadoopPath(self.spark, folder).move_folder(_version_path(self.root, version))
        metadata = {
            "version": version,
            "schema": schema.jsonValue(),
            "partition_by": [],
        }
        return self._as_whole_content(metadata)

    def _as_whole_content(self, metadata: dict) -> PendingVersion:
        return PendingVersion(
            self, self._after(self.last_commit() or _EMPTY_COMMIT, 0, metadata)
        )

    def _after(self, commit: dict, kept: int, metadata: dict) -> dict:
        """Build a commit of the oldest `kept` live versions plus the new version in `metadata`."""
        size = HadoopPath(
            self.spark, _version_path(self.root, metadata["version"])
        ).size()
        live = [*commit["live"][:kept], metadata["version"]]
        sizes = [*commit["sizes"][:kept], size]
        return commit | metadata | {"live": live, "sizes": sizes}

    def _scan(
        self, root: str, versions: Sequence[int], schema: StructType
    ) -> DataFrame:
        reader = self.spark.read.schema(
            StructType(list(schema)).add("version", "integer")
        )
        return reader.option("basePath", root).parquet(
            *[_version_path(root, v) for v in versions]
        )

    def _views(self) -> dict[str, str]:
        return json.loads(self.spark.conf.get(_VIEWS_SETTING, "{}"))

    def _refresh_views(self) -> None:
        for view_name, root in self._views().items():
            if root == self.root:
                self.read().createOrReplaceTempView(view_name)


class Warehouse:
    """The root directory for job output. Defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_scratch_path(spark, "warehouse")
        )

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.root}/tables/{name}")

    def replace_together(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Overwrite several tables concurrently, commit them atomically and return them."""
        writes = [
            functools.partial(self.table(name).draft, df) for name, df in tables.items()
        ]
        return self.commit(run_concurrently(self.spark, *writes))

    def draft_split(
        self, rows: DataFrame, tables: Mapping[str, Sequence[str]]
    ) -> list[PendingVersion]:
        """Stage `tables` (name to columns) in one pass, routing rows by their `table` column."""
        staging_dir = f"{self.root}/tables/_drafts/{uuid.uuid4().hex}"
        rows.write.parquet(staging_dir, partitionBy="table")
        return [
            self.table(name)._adopt(
                f"{staging_dir}/table={name}", rows.select(*columns).schema
            )
            for name, columns in tables.items()
        ]

    def commit(self, pending_versions: Sequence[PendingVersion]) -> list[DataFrame]:
        """Atomically commit all pending versions and return their DataFrames.

        Each table's commit references a shared marker file and is visible only once it exists.
        """
        marker_path = f"_seals/{uuid.uuid4().hex}"
        for table, commit in pending_versions:
            table._commit(commit | {"seal": f"../{marker_path}"})
        HadoopPath(self.spark, f"{self.root}/tables/{marker_path}").write_text("")
        for table, _ in pending_versions:
            table._refresh_views()
        return [pending.read() for pending in pending_versions]

    def report(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/reports/{name}")

    def model(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/models/{name}")

    def runs(self, name: str) -> VersionedFolder:
        """Return the directory where a multi-stage job records progress, one version per run."""
        return VersionedFolder(self.spark, f"{self.root}/runs/{name}")

    def checkpoint(self, name: str) -> str:
        """Return a stream's checkpoint location, next to the tables that record its batch IDs."""
        return f"{self.root}/checkpoints/{name}"

    def obsolete_paths(self) -> Iterator[str]:
        """Yield the directories no longer referenced by any table, report, model or run."""
        for commits_dir in HadoopPath(
            self.spark, f"{self.root}/*/*/_commits"
        ).matches():
            yield from VersionedFolder(
                self.spark, commits_dir.rpartition("/")[0]
            ).obsolete_paths()
        yield from HadoopPath(self.spark, f"{self.root}/tables/_drafts/*").matches()


def _versions_to_keep(sizes: Sequence[int]) -> int | None:
    """Return how many of the oldest versions compaction should skip, or None if it is not due."""
    over_limit = len(sizes) > MAX_LIVE_VERSIONS
    growth_factor = 1 if over_limit else _COMPACTION_GROWTH_FACTOR
    candidates = (
        i for i, size in enumerate(sizes) if sum(sizes[i + 1 :]) > growth_factor * size
    )
    return next(candidates, len(sizes) - 2 if over_limit else None)


def _version_path(root: str, version: int) -> str:
    return f"{root}/version={version:09d}"
