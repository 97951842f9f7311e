"""Parquet tables with atomic, idempotent writes, so jobs can be safely restarted.

Each write is committed atomically as a new directory, `write=<number>.<mode>.<label>`. The label is
an idempotency key: a write with an existing label is skipped, so replaying a micro-batch is a
no-op. Data is never overwritten in place. Later writes supersede earlier ones, and a job deletes
only the superseded directories it wrote itself. A table supports one appending job at a time, plus
one concurrent job that replaces partitions.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from shoptrail.schemas import BOOLEAN, STRING, record
from shoptrail.session import create_small_df
from shoptrail.sources.files import Folder
from shoptrail.sources.inputs import stream_files

# Populated by Spark's partition discovery; identifies the write directory a row came from.
WRITE_COLUMN = "write"


class Write(NamedTuple):
    """Metadata for a committed table write."""

    number: int
    mode: str
    label: str

    @classmethod
    def named(cls, name: str) -> "Write":
        """Parse write metadata from a directory name."""
        number, mode, label = name.removeprefix("write=").split(".", 2)
        return cls(int(number), mode, label)

    @property
    def name(self) -> str:
        """The directory name, which sorts lexicographically in write order."""
        return f"write={self.number:010d}.{self.mode}.{self.label}"


class _Table:
    def __init__(
        self, folder: Folder, schema: StructType, partition_by: str | None = None
    ):
        self.folder = folder
        self.partition_by = partition_by
        self._schema = schema
        self._own_writes: set[str] = set()

    def writes(self) -> list[Write]:
        """List the committed writes, oldest first."""
        return [Write.named(name) for name in self.folder.names()]

    def has_write(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(write.label == label for write in self.writes())

    def version(self) -> int:
        """Return the latest write number, or 0 if there are no writes."""
        return max((write.number for write in self.writes()), default=0)

    def _remove_own(self, paths: Sequence[str]) -> None:
        """Delete the given relative paths, skipping any that this instance did not write."""
        for path in paths:
            if path.partition("/")[0] in self._own_writes:
                (self.folder / path).remove()

    def _append(self, df: DataFrame, label: str | None) -> None:
        committed = self.writes()
        if all(write.label != label for write in committed):
            next_version = committed[-1].number + 1 if committed else 1
            self._write(df, Write(next_version, "append", label or uuid.uuid4().hex))

    def _replace(self, df: DataFrame, version: int, rebalance: bool = True) -> None:
        """Supersede data up to `version`, reusing that number to preserve later appends."""
        self._write(
            df, Write(version, "replace", f"{len(self.writes()):010d}"), rebalance
        )

    def _write(self, df: DataFrame, write: Write, rebalance: bool = True) -> None:
        partition_cols = [self.partition_by] if self.partition_by else []
        if partition_cols and rebalance:
            # Rebalance to write one file per small partition and split skewed ones across tasks.
            df = df.hint("rebalance", *partition_cols)
        with self.folder.publishing(write.name) as staging:
            df.write.partitionBy(*partition_cols).parquet(staging.path)
        self._own_writes.add(write.name)

    def _partitions(self, write: Write) -> set[str]:
        """Return a write's partition directories. An unpartitioned table counts as one."""
        return set((self.folder / write.name).names()) if self.partition_by else {""}

    def _sort_folders(self, writes: Sequence[Write]) -> tuple[list[str], list[str]]:
        """Split the write directories into active and superseded relative paths."""
        active, stale, replaced = [], [], set()
        for write in reversed(writes):
            partitions = (
                self._partitions(write)
                if replaced or write.mode == "replace"
                else set()
            )
            if partitions & replaced:
                active += [
                    f"{write.name}/{name}" for name in sorted(partitions - replaced)
                ]
                stale += [
                    f"{write.name}/{name}" for name in sorted(partitions & replaced)
                ]
            else:
                active.append(write.name)
            if write.mode == "replace":
                replaced |= partitions
        return active, stale

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        spark = self.folder.spark
        if not paths:
            return create_small_df(spark, [], schema).limit(0)
        reader = spark.read.schema(schema).option("basePath", self.folder.path)
        return reader.parquet(*((self.folder / path).path for path in paths))


class AppendTable(_Table):
    """A table that supports appends and whole-partition replacement."""

    @property
    def schema(self) -> StructType:
        """The latest evolved schema, or the declared schema if it has never changed."""
        schema_dir = self.folder / "_schemas"
        versions = schema_dir.names()
        if not versions:
            return self._schema
        return StructType.fromJson((schema_dir / versions[-1]).read_json("schema.json"))

    def widen(self, schema: StructType) -> None:
        """Evolve to a schema with additional fields, which read as null for existing rows."""
        if WRITE_COLUMN in (name.lower() for name in schema.names):
            raise ValueError(f"a table cannot have a column named {WRITE_COLUMN}")
        if schema != self.schema:
            schema_dir = self.folder / "_schemas"
            with schema_dir.publishing(f"{len(schema_dir.names()) + 1:06d}") as staging:
                staging.write_json("schema.json", schema.jsonValue())

    def create(self, df: DataFrame) -> None:
        """Create the table from `df`, raising FileExistsError if it already exists."""
        if self.folder.names():
            raise FileExistsError(f"the table {self.folder.path} already exists")
        self.append(df)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append rows, creating the table if needed. Idempotent for a given `label`."""
        self._append(self._conformed(df), label)

    def replace_partitions(
        self, df: DataFrame, version: int, rebalance: bool = True
    ) -> None:
        """Replace the partitions present in `df` as of `version`, preserving later appends.

        `rebalance` is unnecessary for evenly shuffled rows that either belong to a single table
        partition or are range-partitioned by the partition column.
        """
        self._replace(self._conformed(df), version, rebalance)

    def read(self, version: int | None = None) -> DataFrame:
        """Return a snapshot at `version` (latest by default), unaffected by later writes."""
        schema = self.schema
        writes = [
            write
            for write in self.writes()
            if version is None or write.number <= version
        ]
        return self._scan(self._sort_folders(writes)[0], schema).select(*schema.names)

    def appended(self, after: int, until: int) -> DataFrame:
        """Return rows appended between versions `after` (exclusive) and `until` (inclusive)."""
        schema = self.schema
        paths = [
            w.name
            for w in self.writes()
            if w.mode == "append" and after < w.number <= until
        ]
        return self._scan(paths, schema).select(*schema.names)

    def stream(self, **options) -> DataFrame:
        """Stream existing and future appends, excluding the partition column."""
        self.folder.create()
        pattern = (self.folder / "write=*.append.*").path
        schema = StructType(
            [field for field in self.schema if field.name != self.partition_by]
        )
        return stream_files(
            self.folder.spark, pattern, schema, recursiveFileLookup=True, **options
        )

    def superseded(self) -> list[str]:
        """List superseded directories that a storage retention policy can delete."""
        return [
            (self.folder / path).path for path in self._sort_folders(self.writes())[1]
        ]

    def remove_superseded(self) -> None:
        """Delete superseded partitions this instance wrote, keeping labels to detect replays."""
        if self.partition_by:
            self._remove_own(self._sort_folders(self.writes())[1])

    def _conformed(self, df: DataFrame) -> DataFrame:
        schema = self.schema
        # Avoid `DataFrame.to` if possible: it rebuilds every nested value even when types match.
        types_match = {(f.name, f.dataType.simpleString()) for f in schema} <= set(
            df.dtypes
        )
        return df.select(*schema.names) if types_match else df.to(schema)


class KeyedTable(_Table):
    """A merge-on-read table with one current row per key.

    Upserts append only the changed rows, and reads keep the latest row per key. After `fold_every`
    upserts, the affected partitions are compacted to bound read amplification. Each compaction also
    deletes this instance's writes that the previous compaction superseded, so readers have one
    compaction interval to finish. The partition column, if any, must be one of the keys.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        keys: Sequence[str],
        partition_by: str | None = None,
        fold_every: int = 20,
    ):
        super().__init__(folder, schema, partition_by)
        self.keys = list(keys)
        self.fold_every = fold_every
        self._values = [name for name in schema.names if name not in keys]

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._current(lambda changes: changes)

    def matching(
        self, lookup_df: DataFrame, on: Sequence[str] | None = None
    ) -> DataFrame:
        """Return current rows matching `lookup_df` on the join keys `on` (all keys by default)."""
        join_keys = on or self.keys
        keys_df = lookup_df.select(
            *(col(key).alias(f"_{key}") for key in join_keys)
        ).distinct()
        join_condition = [col(key).eqNullSafe(col(f"_{key}")) for key in join_keys]
        return self._current(
            lambda changes: changes.join(keys_df, join_condition, "left_semi")
        )

    def upsert(
        self, df: DataFrame, label: str | None = None, removed: DataFrame | None = None
    ) -> None:
        """Delete the keys in `removed`, then upsert `df`, which must have one row per key."""
        changes = df.to(self._schema).withColumn("_removed", lit(False))
        if removed is not None and self.writes():
            tombstones = removed.select(*self.keys, lit(True).alias("_removed"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._append(changes, label)
        writes = self.writes()
        if len(_uncompacted_writes(writes)) >= self.fold_every:
            self._fold(writes)
            self._remove_own(self._superseded(writes))

    def accumulate(
        self,
        df: DataFrame,
        label: str,
        combine: Mapping[str, Callable[[str], Column]] | None = None,
        stored: DataFrame | None = None,
    ) -> None:
        """Merge partial aggregates into the table, summing columns not overridden in `combine`.

        If the `matching` rows are already available, pass them as `stored` to avoid a scan.
        """
        agg_exprs = [
            (combine or {}).get(name, F.sum)(name).alias(name) for name in self._values
        ]
        stored = self.matching(df) if stored is None else stored
        combined = stored.unionByName(df.to(self._schema))
        self.upsert(combined.groupBy(*self.keys).agg(*agg_exprs), label)

    def superseded(self) -> list[str]:
        """List superseded directories that a storage retention policy can delete."""
        return [(self.folder / path).path for path in self._superseded(self.writes())]

    def _superseded(self, writes: Sequence[Write]) -> list[str]:
        active = {path.partition("/")[0] for path in self._sort_folders(writes)[0]}
        # The latest upsert may still be replayed, so keep the directory that records its label.
        older = (write.name for write in writes if write.number < writes[-1].number)
        return [name for name in older if name not in active]

    def _fold(self, writes: Sequence[Write]) -> None:
        uncompacted = _uncompacted_writes(writes)
        affected = {name for write in uncompacted for name in self._partitions(write)}
        paths = {
            f"{w.name}/{name}"
            for w in writes
            for name in self._partitions(w) & affected
        }
        changes = self._changes(sorted(paths.difference(self._sort_folders(writes)[1])))
        # Keep recent tombstones for one more compaction so emptied partitions are also replaced.
        is_recent = col(WRITE_COLUMN) >= uncompacted[0].name.removeprefix("write=")
        compacted = self._last_per_key(changes).filter(~col("_removed") | is_recent)
        self._replace(compacted.drop(WRITE_COLUMN), writes[-1].number)

    def _changes(self, paths: Sequence[str]) -> DataFrame:
        return self._scan(
            paths, record(self._schema, _removed=BOOLEAN, **{WRITE_COLUMN: STRING})
        )

    def _current(self, prefilter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        writes = self.writes()
        changes = prefilter(self._changes(self._sort_folders(writes)[0]))
        current = (
            self._last_per_key(changes) if _uncompacted_writes(writes) else changes
        )
        return current.filter("NOT _removed").select(*self._schema.names)

    def _last_per_key(self, changes: DataFrame) -> DataFrame:
        sort_key = struct(WRITE_COLUMN, ~col("_removed"))
        latest = max_by(
            struct(*self._values, "_removed", WRITE_COLUMN), sort_key
        ).alias("last")
        return changes.groupBy(*self.keys).agg(latest).select(*self.keys, "last.*")


def _uncompacted_writes(writes: Sequence[Write]) -> Sequence[Write]:
    """Return appends after the last compaction, or after the first write (its keys are unique)."""
    compaction_indices = [
        index for index, write in enumerate(writes) if write.mode == "replace"
    ]
    return writes[max(compaction_indices, default=0) + 1 :]


class SinkTable(NamedTuple):
    """A table that a single stream appends to through Spark's exactly-once file sink."""

    folder: Folder
    schema: StructType

    def read(self) -> DataFrame:
        """Return the rows of all committed micro-batches."""
        return self.folder.spark.read.schema(self.schema).parquet(self.folder.path)
