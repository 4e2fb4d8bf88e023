"""Landing, quarantine, mart and result tables stored as Parquet folders.

A ``Warehouse`` is a root folder with one sub-folder per namespace and table
(``landing/citibike``, ``mart/trip_fact`` ...). Writes go through Spark's file commit
protocol, so a failed append leaves the table as it was. Tables can also be registered
in the session catalog (``create_namespaces``, ``create_tables``) as external Parquet
tables over the same folders, so SQL users see ``landing.citibike`` and friends.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tripmart import schemas
from tripmart.functions.time import nan_to_null

# For tables in which long stretches of rows repeat: large pages let zstd find the repeats.
REPETITIVE = {"compression": "zstd", "parquet.page.row.count.limit": "10000000"}

NAMESPACES = ("landing", "quarantine", "mart", "results")


class UnknownColumnError(ValueError):
    """A source column has no counterpart in the target table."""


@dataclass
class Warehouse:
    spark: SparkSession
    root: str
    catalog_prefix: str | None = None

    def path(self, namespace: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{namespace}/{table}"

    def exists(self, namespace: str, table: str) -> bool:
        try:
            self.spark.read.parquet(self.path(namespace, table)).schema
            return True
        except AnalysisException:
            return False

    def read(self, namespace: str, table: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(namespace, table))

    def read_or_empty(self, namespace: str, table: str, schema: T.StructType) -> DataFrame:
        if self.exists(namespace, table):
            return self.read(namespace, table, schema)
        return self.spark.createDataFrame([], schema)

    def overwrite(self, df: DataFrame, namespace: str, table: str,
                  partition_by: list[str] | None = None, only_written: bool = False,
                  options: dict[str, str] | None = None) -> None:
        """Replaces the table, or with ``only_written`` just the partitions ``df`` has
        rows for. The mode is set on the write, whatever the session's default is.
        ``options`` are Parquet's."""
        writer = df.write.mode("overwrite").options(**(options or {})).option(
            "partitionOverwriteMode", "dynamic" if only_written else "static")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(namespace, table))

    def append(self, df: DataFrame, namespace: str, table: str,
               partition_by: list[str] | None = None) -> None:
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(namespace, table))

    def max_value(self, namespace: str, table: str, column: str) -> int | None:
        """Largest value of an id column, None for a missing or empty table."""
        if not self.exists(namespace, table):
            return None
        row = self.read(namespace, table).agg(F.max(column).alias("m")).first()
        return None if row is None or row["m"] is None else int(row["m"])

    def next_id(self, namespace: str, table: str, column: str) -> int:
        current = self.max_value(namespace, table, column)
        return 0 if current is None else current + 1

    # Catalog registration -------------------------------------------------------------

    def catalog_name(self, namespace: str) -> str:
        return f"{self.catalog_prefix or ''}{namespace}"

    def create_namespaces(self, namespaces: tuple[str, ...] = NAMESPACES) -> list[str]:
        """Creates each namespace in the session catalog at its folder (idempotent)."""
        names = []
        for ns in namespaces:
            name = self.catalog_name(ns)
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{self.root.rstrip('/')}/{ns}'")
            names.append(name)
        return names

    def create_table(self, namespace: str, table: str, schema: T.StructType,
                     partition_by: list[str] | None = None) -> str:
        """Registers (replacing any earlier registration) an external Parquet table over
        the table's folder; the folder's data is never touched."""
        name = f"`{self.catalog_name(namespace)}`.`{table}`"
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        part = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        self.spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet{part} "
                       f"LOCATION '{self.path(namespace, table)}'")
        if partition_by:
            self.spark.sql(f"MSCK REPAIR TABLE {name}")
        return name

    def create_tables(self) -> list[str]:
        """Registers the four landing tables and the six mart tables."""
        names = [self.create_table("landing", t, s) for t, s in schemas.LANDING_TABLES.items()]
        names += [self.create_table("mart", t, s) for t, (s, _) in schemas.MART_TABLES.items()]
        return names


def conform_by_position(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Values go to ``schema``'s columns by position, whatever ``df`` calls them."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"expected {len(schema.fields)} columns, got {len(df.columns)}")
    cols = []
    for src, field in zip(df.columns, schema.fields):
        c = F.col(f"`{src}`")
        if isinstance(df.schema[src].dataType, (T.DoubleType, T.FloatType)):
            c = nan_to_null(c.cast("double"))
        cols.append(c.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def conform_by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Source columns matched to ``schema`` by name ignoring case; a column the source
    lacks becomes NULL; a source column the table lacks raises ``UnknownColumnError``."""
    targets = {f.name.lower(): f for f in schema.fields}
    unknown = [c for c in df.columns if c.lower() not in targets]
    if unknown:
        raise UnknownColumnError(f"columns not in target table: {unknown}")
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = by_lower.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        c = F.col(f"`{src}`")
        if isinstance(df.schema[src].dataType, (T.DoubleType, T.FloatType)):
            c = nan_to_null(c.cast("double"))
        if isinstance(field.dataType, (T.IntegerType, T.LongType)) and isinstance(
                df.schema[src].dataType, T.StringType):
            c = c.cast("double")
        cols.append(c.cast(field.dataType).alias(field.name))
    return df.select(*cols)
