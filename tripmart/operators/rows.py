"""Row-level helpers: surrogate ids, text limits, parallelism for CPU-heavy steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.schemas import MAX_TEXT_LENGTH


def with_row_ids(df: DataFrame, column: str, start: int = 0) -> DataFrame:
    """Adds a unique long ``column`` >= ``start`` to every row, identical rows included.

    Uses ``monotonically_increasing_id`` (partition index in the upper bits, position in
    the lower ones), so ids are assigned in the same pass as the write with no shuffle,
    no single-task numbering and no content hash that would merge identical rows. Ids are
    unique but not dense; a later append starts above the table's current maximum.
    """
    return df.withColumn(column, F.lit(start).cast("long") + F.monotonically_increasing_id())


def too_long(c: Column, limit: int = MAX_TEXT_LENGTH) -> Column:
    """True when a text value has more than ``limit`` Unicode characters."""
    return F.coalesce(F.char_length(c) > limit, F.lit(False))


def any_too_long(columns: list[str], limit: int = MAX_TEXT_LENGTH) -> Column:
    result = F.lit(False)
    for name in columns:
        result = result | too_long(F.col(name), limit)
    return result


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin repartition only when ``df`` has fewer partitions than the cluster
    has task slots, so CPU-heavy per-row work (polygon tests) runs in parallel even when
    the input is one small file. Large inputs already have enough splits and pass through
    without a shuffle."""
    if df.isStreaming:
        return df
    spark = df.sparkSession
    want = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df


def dense_row_ids(df: DataFrame, column: str, start: int = 0) -> DataFrame:
    """Adds ``column`` = ``start`` + 0, 1, 2 ... without gaps, identical rows included.

    ``df`` must be a scan with row-wise steps only, so that both passes over it, and any
    repeated task, see the same partitions. The first pass counts rows per partition (one
    small row per partition reaches the driver), the second adds each partition's offset to
    the row's position within it. No row moves between partitions, no single task numbers
    everything, and a second run over the same files gives every row the same id."""
    spark = df.sparkSession
    counts = sorted((r["pid"], r["n"]) for r in df.groupBy(F.spark_partition_id().alias("pid")).agg(
        F.count(F.lit(1)).alias("n")).collect())
    offsets, running = [], start
    for pid, n in counts:
        offsets.append((pid, running))
        running += n
    table = spark.createDataFrame(offsets or [(0, start)], "__pid int, __offset long")
    place = F.monotonically_increasing_id()
    tagged = df.withColumn("__pid", F.spark_partition_id()).withColumn(
        "__place", place - F.shiftleft(F.col("__pid").cast("long"), 33))
    return (tagged.join(F.broadcast(table), "__pid", "left")
            .withColumn(column, F.col("__offset") + F.col("__place"))
            .drop("__pid", "__place", "__offset"))
