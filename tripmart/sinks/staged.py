"""Staging folders of CSV files with a header, written and read with one schema.

Text loses types, so the reader never infers: it applies the writer's schema, parses
times with the writer's format and fails on malformed rows rather than nulling them.
Whole-number columns are read through double so that text such as '43.0' (written by
tools that store codes as floats) still lands as the integer 43.

Line breaks inside text are written as %0A and %0D, and % as %25. So every row is one line
and large files can be read by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

CSV_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "escape": '"',
    # Station names carry significant leading and trailing spaces.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

ONE_LINE = {"%": "%25", "\n": "%0A", "\r": "%0D"}


def _rewritten(df: DataFrame, changes: list[tuple[str, str]]) -> DataFrame:
    columns = []
    for field in df.schema.fields:
        column = F.col(f"`{field.name}`")
        for old, new in changes if isinstance(field.dataType, T.StringType) else ():
            column = F.replace(column, F.lit(old), F.lit(new))
        columns.append(column.alias(field.name))
    return df.select(*columns)


def write_stage(df: DataFrame, path: str) -> None:
    """Writes ``df`` as CSV part files with a header, replacing the folder's contents."""
    _rewritten(df, list(ONE_LINE.items())).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_stage(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a stage written by ``write_stage`` back into ``schema``'s types."""
    read_schema = T.StructType([
        T.StructField(f.name, T.DoubleType() if isinstance(f.dataType, T.IntegerType) else f.dataType, True)
        for f in schema.fields])
    df = (spark.read.schema(read_schema).options(**CSV_OPTIONS)
          .option("mode", "FAILFAST").option("enforceSchema", "false").csv(path))
    df = _rewritten(df, [(new, old) for old, new in reversed(ONE_LINE.items())])
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
