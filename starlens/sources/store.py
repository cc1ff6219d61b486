"""Versioned Parquet tables with atomic replacement."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starlens.functions.sql import literal, quoted
from starlens.session import run_in_parallel
from starlens.sources.folders import (
    ROUTE_COLUMN,
    ScratchFolder,
    StagedPartitions,
    qualify_path,
    exists,
    list_committed_folders,
    new_scratch_path,
    rename,
    generate_unique_name,
    write_folder,
    write_routed,
)

log = logging.getLogger(__name__)

VERSION_PREFIX = "version"


class TableStore:
    """A folder of Parquet tables, laid out as ``<path>/<table>/version-<number>-<token>``.

    Each write adds a version, and reads return the latest committed one. As a result, readers
    never see a mix of old and new data, a job can replace a table that it reads from, and
    rerunning a job does not duplicate rows. Earlier versions are retained.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = qualify_path(spark, path or new_scratch_path(spark, "tables"))

    def location(self, name: str) -> str | None:
        """Return the path of a table's latest committed version, or None if there is none."""
        versions = self._versions(name)
        return f"{self.path}/{name}/{versions[-1]}" if versions else None

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        location = self.location(name)
        if location is None:
            raise FileNotFoundError(f"there is no table {name} in {self.path}")
        return self.spark.read.parquet(location)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table with a new version and read it back."""
        location = self._next_version(name)
        stored_df = write_folder(df, location)
        self._published(name, location, stored_df.schema)
        return stored_df

    def write_all(
        self, tables: Mapping[str, DataFrame | Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Replace several tables concurrently and read them back.

        If building a DataFrame triggers Spark jobs, pass a callable to run those concurrently too.
        """

        def write_table(name: str) -> DataFrame:
            source = tables[name]
            return self.write(name, source() if callable(source) else source)

        return dict(
            zip(
                tables,
                run_in_parallel(self.spark, *(partial(write_table, n) for n in tables)),
            )
        )

    def publish(self, name: str, staged: StagedPartitions) -> DataFrame:
        """Replace a table with the staged partition of the same name, without rewriting data."""
        location = self._next_version(name)
        stored_df = staged.move(name, location)
        self._published(name, location, stored_df.schema)
        return stored_df

    def write_split(
        self, df: DataFrame, condition: Column, if_true: str, otherwise: str
    ) -> tuple[DataFrame, DataFrame]:
        """Replace two tables in one pass: one with rows matching a condition, one with the rest."""
        route = F.when(condition, if_true).otherwise(otherwise)
        with write_routed(df, route, self.path) as staged:
            return self.publish(if_true, staged), self.publish(otherwise, staged)

    def write_marked(self, name: str, df: DataFrame, status_col: str) -> DataFrame:
        """Replace a table without storing ``status_col``, and read it back with that column added.

        The status records what a job did to each row. It must be low-cardinality and non-null.
        """
        with write_routed(
            df.withColumnRenamed(status_col, ROUTE_COLUMN),
            F.col(ROUTE_COLUMN),
            self.path,
        ) as staged:
            location = self._next_version(name)
            stored_df = staged.merge(location)
        self._published(name, location, stored_df.drop(ROUTE_COLUMN).schema)
        return stored_df.withColumn(
            status_col, F.col(ROUTE_COLUMN).cast(df.schema[status_col].dataType)
        ).drop(ROUTE_COLUMN)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to the unversioned folder ``<name>.parquet``.

        Unlike a versioned table, this folder can be used as a streaming source.
        """
        if self.location(name):
            raise ValueError(
                f"{name} in {self.path} has versions, which would hide the added rows"
            )
        df.write.parquet(f"{self.path}/{name}.parquet", mode="append")

    def export(self, name: str, df: DataFrame) -> DataFrame:
        """Export a DataFrame to ``<path>/<name>`` as a plain Parquet folder for external tools.

        Any previous export stays in place until the new one is complete, and is then archived
        under ``_superseded``, a name that Parquet readers ignore.
        """
        temp_folder = ScratchFolder(self.spark, self.path, "_draft")
        location = f"{self.path}/{name}"
        try:
            df.write.parquet(temp_folder.path)
            if exists(self.spark, location):
                rename(
                    self.spark,
                    location,
                    f"{self.path}/_superseded/{generate_unique_name(name)}",
                )
            rename(self.spark, temp_folder.path, location)
        finally:
            temp_folder.remove()
        return self.spark.read.schema(df.schema).parquet(location)

    def _versions(self, name: str) -> list[str]:
        return list_committed_folders(
            self.spark, f"{self.path}/{name}", f"{VERSION_PREFIX}-*"
        )

    def _next_version(self, name: str) -> str:
        latest_version = max(
            (int(version.split("-")[1]) for version in self._versions(name)), default=0
        )
        return f"{self.path}/{name}/{generate_unique_name(f'{VERSION_PREFIX}-{latest_version + 1:08d}')}"

    def _published(self, name: str, location: str, schema: StructType) -> None:
        """Hook called after ``location`` becomes the current version of a table."""
        log.info("wrote table %s to %s", name, location)


class Database(TableStore):
    """A table store that also registers its tables in the Spark catalog.

    The database is created if it does not exist. Each write drops and recreates its table over the
    committed files. Tables are external, so dropping one deletes no data. If no database name is
    given, a unique one is generated to avoid replacing existing tables.
    """

    def __init__(
        self, spark: SparkSession, name: str | None = None, path: str | None = None
    ) -> None:
        super().__init__(spark, path)
        self.name = name or generate_unique_name("starlens").replace("-", "_")
        location = literal(self.path)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.name)} LOCATION {location}"
        )

    def _published(self, name: str, location: str, schema: StructType) -> None:
        super()._published(name, location, schema)
        table = f"{quoted(self.name)}.{quoted(name)}"
        catalog = self.spark.catalog
        if catalog.tableExists(table):
            if catalog.getTable(table).tableType != "EXTERNAL":
                raise ValueError(
                    f"{table} is not an external table; dropping it would lose data"
                )
            self.spark.sql(f"DROP TABLE {table}")
        self.spark.sql(
            f"CREATE TABLE {table} ({schema.toDDL()}) USING parquet LOCATION {literal(location)}"
        )
