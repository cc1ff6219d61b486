"""Exactly-once micro-batch writes to Parquet tables.

On restart, Spark replays the uncommitted micro-batch with the same ID and rows. Each batch is
written to its own directory, and batches that already have a committed directory are skipped.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starlens.operators.frames import create_literal_df
from starlens.sources.folders import (
    ScratchFolder,
    exists,
    list_committed_folders,
    new_scratch_path,
    get_or_create_marker,
    stored_briefly,
    write_folder,
)
from starlens.sources.tables import stream_location, resolve_table_location

# Batch ID reserved for a table's initial rows; Spark's batch IDs start at 0.
INITIAL_BATCH_ID = -1
# A batch directory holds either a delta or a full snapshot.
ADDED, WHOLE = "added", "whole"
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# State that never expires must stay off-heap, and each batch should checkpoint only its changes.
# State format version 3 keeps both sides of a join in one store instead of four.
STATE_STORE_CONF = {
    STATE_STORE_PROVIDER_KEY: ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


@dataclass(frozen=True)
class TablePart:
    """A committed directory holding one batch's delta or a full snapshot as of that batch."""

    batch_id: int
    path: str


class BatchTable:
    """A table written incrementally by a single stream.

    Without ``combine``, rows are appended. With it, all added rows are merged on read, for example
    into the latest row or the sums per key, and each batch must already be combined. The write
    cost then depends only on the batch size, and the table is compacted into a snapshot every
    ``fold_every`` batches to keep reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        fold_every: int = 16,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.combine = combine
        self.fold_every = fold_every
        self._written: dict[int, ScratchFolder] = {}

    @cached_property
    def parts(self) -> list[TablePart]:
        """The committed parts, oldest first. Listed once, then tracked in memory by the writer."""
        return self._stored_parts()

    def read(self) -> DataFrame:
        """Read the current table, including rows written by other applications."""
        parts = self._stored_parts()
        df = self.rows_of(parts)
        return self.combine(df) if self.combine and len(parts) > 1 else df

    def rows_of(self, parts: list[TablePart]) -> DataFrame:
        """Read the given parts without applying ``combine``."""
        if not parts:
            return create_literal_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(part.path for part in parts)
        )

    def has(self, batch_id: int) -> bool:
        """Return whether the table already includes the batch."""
        return bool(self.parts) and self.parts[-1].batch_id >= batch_id

    def add(self, batch_id: int, df: DataFrame) -> None:
        """Add a batch unless it is already committed, compacting the table when due."""
        if self.combine and len(self.parts) >= self.fold_every:
            self.replace(
                batch_id, self.combine(self.rows_of(self.parts).unionByName(df))
            )
        else:
            self.store(batch_id, partial(write_folder, df))

    def replace(self, batch_id: int, df: DataFrame) -> None:
        """Overwrite the table with ``df`` unless the batch is already committed."""
        self.store(batch_id, partial(write_folder, df), WHOLE)

    def store(
        self, batch_id: int, write: Callable[[str], object], kind: str = ADDED
    ) -> None:
        """Call ``write`` with a new batch directory unless the batch is already committed."""
        if self.has(batch_id):
            return
        folder = ScratchFolder(
            self.spark, self.path, f"batch-{batch_id - INITIAL_BATCH_ID:012d}-{kind}"
        )
        write(folder.path)
        self._written[batch_id] = folder
        if kind == WHOLE and self.parts:
            # The replaced version may still have readers; delete only older parts from this run.
            for stale_id in [
                written_id
                for written_id in self._written
                if written_id < self.parts[0].batch_id
            ]:
                self._written.pop(stale_id).remove()
            self.parts.clear()
        self.parts.append(TablePart(batch_id, folder.path))

    def _stored_parts(self) -> list[TablePart]:
        parts: dict[int, TablePart] = {}
        for name in list_committed_folders(self.spark, self.path, "batch-*"):
            _, sequence_number, kind, _ = name.split("-")
            if kind == WHOLE:
                parts.clear()
            batch_id = int(sequence_number) + INITIAL_BATCH_ID
            parts.setdefault(batch_id, TablePart(batch_id, f"{self.path}/{name}"))
        return list(parts.values())


def append_routed_batch(
    tables: Mapping[str, BatchTable],
    batch_id: int,
    df: DataFrame,
    route: Column,
    folder: str,
) -> None:
    """Materialize a batch once and append each row to the table named by ``route``."""
    if not all(table.has(batch_id) for table in tables.values()):
        with stored_briefly(df, folder) as materialized_df:
            for name, table in tables.items():
                table.add(
                    batch_id,
                    materialized_df.filter(route == name).select(*table.schema.names),
                )


def commit_state(batch_df: DataFrame) -> None:
    """Force evaluation of a replayed stateful batch whose output is already committed.

    Spark commits a batch's state only when its rows are evaluated.
    """
    batch_df.write.format("noop").mode("append").save()


class StreamingJob(ABC):
    """Base class for streaming jobs that keep their checkpoint and tables in one directory.

    A job restarted with the same directory resumes from its checkpoint.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, "stream")

    def as_first_seen(self, data_dir: str, name: str) -> DataFrame:
        """Stream a table, pinned to the version that was current on the job's first run."""
        return stream_location(self.spark, self._first_location(data_dir, name), name)

    def follow(self, data_dir: str, name: str) -> DataFrame:
        """Stream an append-only table. Raise if it was overwritten, to avoid double counting."""
        if self._first_location(data_dir, name) != resolve_table_location(
            self.spark, data_dir, name
        ):
            raise ValueError(
                f"{name} was replaced since {self.folder} began; use a new folder"
            )
        return self.as_first_seen(data_dir, name)

    def prepare(self, source_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return source_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(self, source_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, or with ``availableNow`` if omitted."""
        writer = (
            self.prepare(source_df)
            .writeStream.foreachBatch(self.apply)
            .outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**{"processingTime": every} if every else {"availableNow": True})
        )
        if self.spark.conf.get(STATE_STORE_PROVIDER_KEY, None):
            return writer.start()
        # A query copies its configuration at startup, so these keys can be unset afterwards.
        unset_keys = [
            key for key in STATE_STORE_CONF if self.spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            self.spark.conf.set(key, STATE_STORE_CONF[key])
        try:
            return writer.start()
        finally:
            for key in unset_keys:
                self.spark.conf.unset(key)

    def catch_up(self, source_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(source_df).awaitTermination()
        return self.result()

    def _first_location(self, data_dir: str, name: str) -> str:
        current_location = resolve_table_location(self.spark, data_dir, name)
        if not exists(self.spark, current_location):
            raise FileNotFoundError(f"there is no table {name} in {data_dir}")
        return get_or_create_marker(
            self.spark, f"{self.folder}/sources/{name}", current_location
        )
