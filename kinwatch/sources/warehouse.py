"""Parquet tables stored under one root directory and registered as external tables."""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kinwatch.operators.joins import HotKeys, lookup_join
from kinwatch.settings import Settings
from kinwatch.sources import files


class MissingTableError(RuntimeError):
    """Raised when a required table has not been fully written by an upstream job."""


class Warehouse:
    """Reads, writes and registers the tables of one database.

    The files are the source of truth and the catalog is derived from them. A table is readable only
    if its last write completed, and a new session can find it even without a persistent metastore.
    """

    def __init__(self, spark: SparkSession, settings: Settings):
        self.spark = spark
        self.settings = settings
        self.names = settings.tables
        self._registered: set[str] = set()
        self._catalog_lock = threading.Lock()

    def folder(self, table: str) -> str:
        return files.qualify_path(self.spark, f"{self.settings.root}/{table}")

    def full_name(self, table: str) -> str:
        return f"{_quote_identifier(self.settings.database)}.{_quote_identifier(table)}"

    def has(self, table: str) -> bool:
        return table in self._registered or files.is_complete(
            self.spark, self.folder(table)
        )

    def read(self, table: str) -> DataFrame:
        """Read the table through the catalog, registering it first if needed."""
        if not self.has(table):
            raise MissingTableError(
                f"{self.folder(table)} is absent or unfinished; run its job."
            )
        if table not in self._registered:
            folder = self.folder(table)
            self.register(table, folder, self._files(folder).schema)
        return self.spark.table(self.full_name(table))

    def overwrite(self, table: str, df: DataFrame, schema: str | None = None) -> int:
        """Overwrite the table with ``df``, cast to ``schema`` if given; return the row count."""
        if schema:
            df = df.to(StructType.fromDDL(schema))
        self._external_location(table)
        self._registered.discard(table)
        use_zstd = table in (
            self.names.nodes,
            self.names.edges,
            self.names.graph_features,
        )
        options = files.COMPRESSION_OPTIONS if use_zstd else None
        n_rows = files.write_parquet(df, self.folder(table), options=options)["n_rows"]
        self.register(table, self.folder(table), df.schema)
        return n_rows

    def lacking(self, table: str, df: DataFrame, key: str) -> DataFrame:
        """Return the rows of ``df`` whose unique ``key`` is not yet in the table.

        This works even if the table's last write was interrupted.
        """
        if not files.exists(self.spark, self.folder(table)):
            return df
        existing_keys = self._files(self.folder(table), df.select(key).schema).dropna()
        new_df = lookup_join(
            df,
            existing_keys,
            key,
            "anti",
            max_table_rows=existing_keys.count(),
            hot_keys=HotKeys.none,
        )
        return new_df.select(df.columns)

    def append(self, table: str, df: DataFrame) -> int:
        """Append ``df`` to the table and return the number of rows written.

        Columns missing from older rows are read as null. Each attempt writes to its own
        subdirectory, so a retry never commits the partial output of a killed attempt.
        """
        folder = self.folder(table)
        if table in self._registered and not files.exists(self.spark, folder):
            raise MissingTableError(
                f"{table} is registered in place; import it to add rows."
            )
        write_metrics = files.write_parquet(df, f"{folder}/added-{uuid.uuid4().hex}")
        files.mark_complete(self.spark, folder)
        self.register(table, folder, df.schema)
        return write_metrics["n_rows"]

    def register(self, table: str, location: str, schema: StructType) -> None:
        """Register the Parquet data at ``location``, creating the database and table if needed.

        A catalog entry with a different location or schema is replaced without deleting its files.
        """
        name = self.full_name(table)
        catalog = self.spark.catalog
        location = files.qualify_path(self.spark, location)
        with self._catalog_lock:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.settings.database)} LOCATION :root",
                args={"root": files.qualify_path(self.spark, self.settings.root)},
            )
            location_matches = self._external_location(table) == location
            if (
                location_matches
                and self.spark.table(name).schema.simpleString()
                == schema.simpleString()
            ):
                catalog.refreshTable(name)
            else:
                self.spark.sql(f"DROP TABLE IF EXISTS {name}")
                catalog.createTable(
                    name, location, "parquet", schema, recursiveFileLookup="true"
                )
            self._registered.add(table)

    def _external_location(self, table: str) -> str | None:
        """Return the table's location, or ``None`` if it is not in the catalog.

        Raises ``ValueError`` if the table is not external, as managed tables must not be replaced.
        """
        name = self.full_name(table)
        if not self.spark.catalog.tableExists(name):
            return None
        metadata_rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
        metadata = {row.col_name: row.data_type for row in metadata_rows}
        if metadata["Type"] != "EXTERNAL":
            raise ValueError(
                f"{name} exists and is not an external table; choose another name."
            )
        return files.qualify_path(self.spark, metadata["Location"])

    def _files(self, folder: str, schema: StructType | None = None) -> DataFrame:
        return self.spark.read.load(folder, "parquet", schema, recursiveFileLookup=True)


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
