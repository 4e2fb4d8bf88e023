"""Readers for the raw Parquet inputs with declared column types.

Each reader selects the declared columns by name, ignoring case, casts them to the
declared type and turns NaN into NULL. Only the named columns reach the scan, so
Parquet column pruning applies to every downstream query.
"""

from __future__ import annotations

from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart import schemas
from tripmart.functions.time import nan_to_null

RAW_TABLES = {
    "bike_trips": schemas.RAW_BIKE,
    "taxi_trips": schemas.RAW_TAXI,
    "taxi_zones": schemas.RAW_ZONES,
    "weather_daily": schemas.RAW_WEATHER,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType, missing_ok: bool = True) -> DataFrame:
    """``df`` reduced to ``schema`` (see ``conform_columns``)."""
    return df.select(*conform_columns(df, schema, missing_ok))


def conform_columns(df: DataFrame, schema: T.StructType, missing_ok: bool = True) -> list[Column]:
    """Select ``schema``'s columns from ``df`` by case-insensitive name, cast to the declared
    types. Doubles lose NaN (it becomes NULL) before any integer cast; columns absent from
    ``df`` become NULL when ``missing_ok``."""
    by_lower = {c.lower(): c for c in df.columns}
    cols: list[Column] = []
    for field in schema.fields:
        source = by_lower.get(field.name.lower())
        if source is None:
            if not missing_ok:
                raise ValueError(f"column {field.name} is missing")
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        src_type = df.schema[source].dataType
        c = F.col(f"`{source}`")
        if isinstance(src_type, (T.DoubleType, T.FloatType)):
            c = nan_to_null(c.cast("double"))
        if isinstance(field.dataType, T.TimestampNTZType) and isinstance(src_type, T.TimestampType):
            # An instant (UTC-adjusted file) is read as its UTC wall clock, whatever
            # the session time zone.
            c = F.timestamp_add("MICROSECOND", F.unix_micros(c),
                                F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
        cols.append(c.cast(field.dataType).alias(field.name))
    return cols


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return conform(spark.read.parquet(path), schema)


def read_bike_trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "bike_trips"), schemas.RAW_BIKE)


def unknown_columns(df: DataFrame, schema: T.StructType) -> list[str]:
    known = {f.name.lower() for f in schema.fields}
    return [c for c in df.columns if c.lower() not in known]


def read_each_type(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet files whose stored types may differ, with ``schema``'s types; columns it does
    not know stay. Spark compares the files' schemas in a job of its own; only if they
    conflict is each file's footer read here, and files stored alike are scanned together."""
    merged = spark.read.option("mergeSchema", "true")
    try:
        groups = [merged.parquet(path)]
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        alike: dict[str, list[str]] = {}
        for file in sorted(spark.read.parquet(path).inputFiles()):
            alike.setdefault(spark.read.parquet(file).schema.json(), []).append(file)
        groups = [spark.read.parquet(*files) for files in alike.values()]
    parts = [df.select(*conform_columns(df, schema), *[f"`{c}`" for c in unknown_columns(df, schema)])
             for df in groups]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def read_taxi_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Taxi trips with declared types. Columns that the schema does not know stay too, so
    that a load into a table without them fails instead of losing them."""
    return read_each_type(spark, table_path(folder, "taxi_trips"), schemas.RAW_TAXI)


def read_zones(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "taxi_zones"), schemas.RAW_ZONES)


def read_weather(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "weather_daily"), schemas.RAW_WEATHER)


def scan_taxi_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """The taxi trip Parquet files with declared column types, names matched ignoring case."""
    return read_taxi_trips(spark, folder).select(*schemas.RAW_TAXI.names)
