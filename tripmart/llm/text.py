"""Column expressions on texts and the store for intermediate tables."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.session import scratch_path

SPACE = r"[\x20\x09-\x0D]+"


def words(text: Column, between: str = SPACE) -> Column:
    """The stretches of ``text`` between matches of ``between``; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), between), "")


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def digest(text: Column) -> Column:
    """SHA-256 of the UTF-8 text in lower-case hex digits."""
    return F.sha2(text.cast("binary"), 256)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read back, so that
    later steps neither compute it again nor depend on the executors that made it."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def small(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """``df`` marked for broadcasting if it is counted to be short; else as it is, for
    Spark to join by a shuffle."""
    return F.broadcast(df) if df.count() <= most_rows else df
