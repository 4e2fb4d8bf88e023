"""End-to-end jobs: direct and staged loads, the mart build, a full refresh, a monthly
load, upserts and an export to an external database.

The ``(spark, folder)`` functions run a job against the raw tables in ``folder`` into a
fresh warehouse under the session's checkpoint folder and return what the job wrote.
The ``*_into`` functions take an explicit ``Warehouse`` for production use.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart import schemas
from tripmart.jobs import landing
from tripmart.operators import spatial
from tripmart.operators.rows import dense_row_ids, with_row_ids
from tripmart.plans import pairs
from tripmart.plans.inputs import load
from tripmart.session import scratch_path
from tripmart.sinks import staged
from tripmart.sinks.changes import BATCH, current_rows
from tripmart.sinks.warehouse import REPETITIVE, Warehouse, conform_by_name, conform_by_position
from tripmart.sources import raw


def scratch_warehouse(spark: SparkSession, name: str) -> Warehouse:
    return Warehouse(spark, scratch_path(spark, name))


# Direct loads ---------------------------------------------------------------------------

def ingest_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Raw daily weather -> landing.weather with parsed dates and unique ids."""
    wh = scratch_warehouse(spark, "ingest-weather")
    return landing.land_weather(wh, raw.read_weather(spark, folder))


def ingest_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Zone ids and names -> landing.zone, one row per shape record."""
    wh = scratch_warehouse(spark, "ingest-zones")
    return landing.land_zones(wh, raw.read_zones(spark, folder))


def ingest_bike_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Raw bike trips -> landing.citibike with times, rounded duration and zones."""
    wh = scratch_warehouse(spark, "ingest-bike")
    i = load(spark, folder)
    return landing.land_bike(wh, i.raw_bike, i.index)


def ingest_taxi_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Raw taxi trips -> landing.yellow_taxi with unique ids and rounded duration."""
    wh = scratch_warehouse(spark, "ingest-taxi")
    return landing.land_taxi(wh, raw.read_taxi_trips(spark, folder))


# Staged loads ---------------------------------------------------------------------------

def stage_bike(wh: Warehouse, raw_bike: DataFrame, index: spatial.GridIndex, stage: str) -> None:
    """Transform step: landing-ready bike rows written to a CSV stage (quarantine kept)."""
    split = landing.bike_rows(raw_bike, index)
    staged.write_stage(split.landed, stage)
    wh.append(split.quarantined, "quarantine", "citibike")


def load_bike_stage(wh: Warehouse, stage: str) -> DataFrame:
    """Load step: the stage read back with the writer's schema, appended to landing."""
    rows = staged.read_stage(wh.spark, stage, schemas.LANDING_BIKE)
    wh.append(rows, "landing", "citibike")
    return wh.read("landing", "citibike", schemas.LANDING_BIKE)


def stage_taxi(raw_taxi: DataFrame, stage: str) -> None:
    staged.write_stage(landing.taxi_rows(raw_taxi), stage)


def load_taxi_stage(wh: Warehouse, stage: str) -> DataFrame:
    no_id = T.StructType(schemas.LANDING_TAXI.fields[1:])
    rows = conform_by_name(staged.read_stage(wh.spark, stage, no_id), no_id)
    start = wh.next_id("landing", "yellow_taxi", "yellowtaxi_trip_id")
    with_ids = with_row_ids(rows, "yellowtaxi_trip_id", start).select(
        *[f.name for f in schemas.LANDING_TAXI.fields])
    wh.append(with_ids, "landing", "yellow_taxi")
    return wh.read("landing", "yellow_taxi", schemas.LANDING_TAXI).filter(
        F.col("yellowtaxi_trip_id") >= start)


def ingest_bike_staged(spark: SparkSession, folder: str) -> DataFrame:
    """Bike trips transformed, staged as CSV, then loaded from the stage alone."""
    wh = scratch_warehouse(spark, "staged-bike")
    i = load(spark, folder)
    stage = wh.path("stage", "citibike")
    stage_bike(wh, i.raw_bike, i.index, stage)
    return load_bike_stage(wh, stage)


def ingest_taxi_staged(spark: SparkSession, folder: str) -> DataFrame:
    """Taxi trips transformed, staged as CSV, then loaded from the stage alone."""
    wh = scratch_warehouse(spark, "staged-taxi")
    stage = wh.path("stage", "yellow_taxi")
    stage_taxi(raw.read_taxi_trips(spark, folder), stage)
    return load_taxi_stage(wh, stage)


def staged_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Landed bike rows written to a CSV stage and read back with the writer's schema."""
    i = load(spark, folder)
    stage = scratch_path(spark, "stage-round-trip")
    staged.write_stage(i.bike, stage)
    return staged.read_stage(spark, stage, schemas.LANDING_BIKE)


# Appends -------------------------------------------------------------------------------

def append_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Taxi rows with duration appended twice to an empty landing table by column name
    (case ignored, missing columns NULL, unknown columns rejected)."""
    wh = scratch_warehouse(spark, "append-by-name")
    source = landing.taxi_rows(raw.read_taxi_trips(spark, folder))
    for _ in range(2):
        rows = conform_by_name(source, T.StructType(schemas.LANDING_TAXI.fields[1:]))
        start = wh.next_id("landing", "yellow_taxi", "yellowtaxi_trip_id")
        wh.append(with_row_ids(rows, "yellowtaxi_trip_id", start).select(
            *[f.name for f in schemas.LANDING_TAXI.fields]), "landing", "yellow_taxi")
    return wh.read("landing", "yellow_taxi", schemas.LANDING_TAXI)


def append_columns(spark: SparkSession, folder: str) -> DataFrame:
    """A second weather load appended by position onto a table holding a first load."""
    wh = scratch_warehouse(spark, "append-columns")
    raw_weather = raw.read_weather(spark, folder)
    landing.land_weather(wh, raw_weather)
    source = landing.weather_rows(raw_weather).landed.select(
        F.col("date").alias("d"), F.col("AWND").alias("wind"), F.col("PRCP").alias("rain"),
        F.col("TAVG").alias("temp"))
    no_id = T.StructType(schemas.LANDING_WEATHER.fields[1:])
    rows = conform_by_position(source, no_id)
    start = wh.next_id("landing", "weather", "weather_id")
    wh.append(with_row_ids(rows, "weather_id", start).select(
        *[f.name for f in schemas.LANDING_WEATHER.fields]), "landing", "weather")
    return wh.read("landing", "weather", schemas.LANDING_WEATHER)


# The star schema -------------------------------------------------------------------------

def build_mart_into(wh: Warehouse) -> DataFrame:
    """Rebuilds the six mart tables from the landing tables (a rerun replaces them) and
    returns the trip fact as written."""
    w = wh.read("landing", "weather", schemas.LANDING_WEATHER)
    z = wh.read("landing", "zone", schemas.LANDING_ZONE)
    b = wh.read("landing", "citibike", schemas.LANDING_BIKE)
    t = wh.read("landing", "yellow_taxi", schemas.LANDING_TAXI)
    wh.overwrite(w.select(F.col("date").alias("time_id")).distinct(), "mart", "date_time")
    wh.overwrite(w.distinct(), "mart", "weather")
    wh.overwrite(z.distinct(), "mart", "zone")
    wh.overwrite(b.distinct(), "mart", "citibike")
    wh.overwrite(t.distinct(), "mart", "yellow_taxi")
    fact = pairs.trip_fact(b, t, w)
    # The fact is stored partitioned by date so that date-bounded queries prune files.
    # Each join task writes its own rows (no shuffle by date, which a busy day would skew).
    wh.overwrite(fact, "mart", "trip_fact", partition_by=["time_id"], options=REPETITIVE)
    return wh.read("mart", "trip_fact", schemas.TRIP_FACT)


def land_all(wh: Warehouse, spark: SparkSession, folder: str) -> None:
    """Lands the four raw tables into empty (replaced) landing tables."""
    i = load(spark, folder)
    split_w = landing.weather_rows(i.raw_weather)
    wh.overwrite(with_row_ids(split_w.landed, "weather_id").select(
        *[f.name for f in schemas.LANDING_WEATHER.fields]), "landing", "weather")
    wh.overwrite(split_w.quarantined, "quarantine", "weather")
    split_z = landing.zone_rows(i.raw_zones)
    wh.overwrite(split_z.landed, "landing", "zone")
    wh.overwrite(split_z.quarantined, "quarantine", "zone")
    landing.land_bike(wh, i.raw_bike, i.index, mode="overwrite")
    landing.land_taxi(wh, i.raw_taxi, mode="overwrite")


def build_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Landing tables filled from the raw tables, then the star schema; returns the fact."""
    wh = scratch_warehouse(spark, "mart")
    land_all(wh, spark, folder)
    return build_mart_into(wh)


def full_refresh_into(wh: Warehouse, folder: str) -> DataFrame:
    """Creates namespaces and tables, lands the raw tables, rebuilds the mart and writes
    the per-route answer table; every step replaces, so a rerun or a restart after a
    stop leaves the same tables as one clean run."""
    spark = wh.spark
    land_all(wh, spark, folder)
    build_mart_into(wh)
    w = wh.read("landing", "weather", schemas.LANDING_WEATHER)
    b = wh.read("landing", "citibike", schemas.LANDING_BIKE)
    t = wh.read("landing", "yellow_taxi", schemas.LANDING_TAXI)
    wh.overwrite(pairs.route_avg_duration_diff(b, t, w), "results", "route_avg_duration_diff")
    wh.create_namespaces()
    wh.create_tables()
    wh.create_table("results", "route_avg_duration_diff", schemas.ROUTE_AVG)
    return wh.read("results", "route_avg_duration_diff", schemas.ROUTE_AVG)


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The whole pipeline in one run: landing, mart and the route answer table."""
    prefix = f"tm_{uuid.uuid4().hex[:8]}_"
    wh = Warehouse(spark, scratch_path(spark, "refresh"), catalog_prefix=prefix)
    return full_refresh_into(wh, folder)


# Monthly partitions ----------------------------------------------------------------------

def _month_filter(c, month: str):
    return F.date_format(c, "yyyy-MM") == F.lit(month)


def ingest_month_into(wh: Warehouse, folder: str, month: str) -> DataFrame:
    """Lands one calendar month into tables partitioned by ``source_month``, replacing
    only that month's partitions (dynamic partition overwrite). Ids count on without gaps from
    a base of the month's own, so months never share ids and a rerun gives the same ones. Rejected bike
    rows go to the month's quarantine if their start names it or names no month at all."""
    spark = wh.spark
    i = load(spark, folder)
    base = int(month.replace("-", "")) * 10_000_000_000
    tag = F.lit(month).alias("source_month")
    weather = landing.weather_rows(i.raw_weather).landed
    weather = weather.filter(_month_filter(F.col("date"), month))
    weather = dense_row_ids(weather, "weather_id", base).select(
        *[f.name for f in schemas.LANDING_WEATHER.fields], tag)
    split = landing.bike_rows(i.raw_bike, i.index)
    named = F.regexp_extract("started_at", r"^\d{4}-\d{2}(?=-)", 0)
    rejected = split.quarantined.filter(F.coalesce(named, F.lit("")).isin(month, "")).select("*", tag)
    wh.overwrite(rejected, "quarantine", "citibike", partition_by=["source_month"], only_written=True)
    bike = split.landed.filter(
        _month_filter(F.col("started_at"), month)).select("*", tag)
    taxi = landing.taxi_rows(i.raw_taxi).filter(_month_filter(F.col("tpep_pickup_datetime"), month))
    taxi = dense_row_ids(taxi, "yellowtaxi_trip_id", base).select(
        *[f.name for f in schemas.LANDING_TAXI.fields], tag)
    for df, table in ((weather, "weather"), (bike, "citibike"), (taxi, "yellow_taxi")):
        wh.overwrite(df, "landing", table, partition_by=["source_month"], only_written=True)
    counts = []
    for table in ("weather", "citibike", "yellow_taxi"):
        schema = T.StructType([*schemas.LANDING_TABLES[table].fields, T.StructField("source_month", T.StringType())])
        counts.append(wh.read("landing", table, schema).filter(F.col("source_month") == month)
                      .agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(table).alias("table_name"), F.lit(month).alias("source_month"),
                              "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def ingest_month(spark: SparkSession, folder: str, month: str = "2023-02") -> DataFrame:
    """One month (default February 2023) into month-partitioned landing tables."""
    wh = scratch_warehouse(spark, "month")
    return ingest_month_into(wh, folder, month)


# Previews, upserts, export ----------------------------------------------------------------

def head_rows(spark: SparkSession, folder: str, n: int = 2000) -> DataFrame:
    """The first ``n`` raw bike rows in stored order (files by path, rows by position),
    as a quick preview; a distributed top-n on (file, row index), never a full sort."""
    df = spark.read.parquet(raw.table_path(folder, "bike_trips")).select(
        "*", F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.row_index").alias("__row"))
    first = df.orderBy("__file", "__row").limit(n).drop("__file", "__row")
    return raw.conform(first, schemas.RAW_BIKE)


def upsert_into(wh: Warehouse, source: DataFrame, table: str, schema: T.StructType,
                key: str, order: list[str], newer_wins: bool = False) -> DataFrame:
    """Merges ``source`` into ``table`` keyed by ``key``: per key the row with the largest
    ``order`` values (then the largest whole row) wins, with ``newer_wins`` the best row of
    the newest load. Only rows that change the table are written, beside the older ones, so
    a stop midway loses nothing and merging the same source again changes nothing."""
    columns = [f.name for f in schema.fields]
    version = F.struct(*order, *[c for c in columns if c != key and c not in order])
    stored = current_rows(wh, "merge", table, schema, [key]).select(key, version.alias("old"))
    both = stored.unionByName(source.select(key, version.alias("new")), allowMissingColumns=True)
    best = both.groupBy(key).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    wins = ~F.col("new").eqNullSafe(F.col("old")) if newer_wins else F.col("new") > F.col("old")
    changed = best.filter(F.col("new").isNotNull() & (F.col("old").isNull() | wins)).select(
        *[F.col(c) if c == key else F.col(f"new.{c}").alias(c) for c in columns])
    batch = F.lit(wh.next_id("merge", table, BATCH)).cast("long")
    wh.append(changed.withColumn(BATCH, batch), "merge", table, partition_by=[BATCH])
    return current_rows(wh, "merge", table, schema, [key])


def upsert_bike_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Landed bike rows merged by ride id: re-issued records replace earlier versions."""
    wh = scratch_warehouse(spark, "upsert-bike")
    i = load(spark, folder)
    return upsert_into(wh, i.bike, "citibike", schemas.LANDING_BIKE, "ride_id", ["ended_at"])


def upsert_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Landed weather merged by date: a day reported again takes the later report."""
    wh = scratch_warehouse(spark, "upsert-weather")
    i = load(spark, folder)
    return upsert_into(wh, i.weather, "weather", schemas.LANDING_WEATHER, "date", ["weather_id"],
                       newer_wins=True)


JDBC_TYPES = {
    T.StringType: f"VARCHAR({schemas.MAX_TEXT_LENGTH})",
    T.TimestampNTZType: "TIMESTAMP",
    T.DoubleType: "DOUBLE",
    T.IntegerType: "INTEGER",
    T.LongType: "BIGINT",
    T.DateType: "DATE",
}


def create_remote_table(spark: SparkSession, url: str, table: str, schema: T.StructType) -> None:
    """Creates the remote table with text limited to 45 characters, as the warehouse
    declares it. Runs one DDL statement from the driver over a plain JDBC connection.
    Spark binds NULL text as CLOB for Derby, so there the limit is declared as CLOB(45)."""
    types = dict(JDBC_TYPES)
    if url.startswith("jdbc:derby:"):
        types[T.StringType] = f"CLOB({schemas.MAX_TEXT_LENGTH})"
    cols = ", ".join(f'"{f.name}" {types[type(f.dataType)]}' for f in schema.fields)
    conn = spark.sparkContext._jvm.java.sql.DriverManager.getConnection(url)
    try:
        conn.createStatement().execute(f"CREATE TABLE {table} ({cols})")
    finally:
        conn.close()


def export_jdbc_into(rows: DataFrame, url: str, table: str, batch_size: int = 1000) -> DataFrame:
    """Appends ``rows`` to a remote table in batches (one transaction per partition) and
    reads back what arrived."""
    (rows.write.format("jdbc").mode("append")
     .option("url", url).option("dbtable", table).option("batchsize", batch_size)
     .option("isolationLevel", "READ_COMMITTED")
     .save())
    back = (rows.sparkSession.read.format("jdbc").option("url", url).option("dbtable", table)
            .option("preferTimestampNTZ", "true").load())
    by_lower = {c.lower(): c for c in back.columns}
    return back.select(*[F.col(f"`{by_lower[f.name.lower()]}`").cast(f.dataType).alias(f.name)
                         for f in rows.schema.fields])


def export_jdbc(spark: SparkSession, folder: str) -> DataFrame:
    """Landed bike rows exported to a table of an embedded in-memory Derby database,
    which only this application's processes can see, and read back."""
    i = load(spark, folder)
    url = f"jdbc:derby:memory:tripmart_{uuid.uuid4().hex[:8]};create=true"
    create_remote_table(spark, url, "CITIBIKE", schemas.LANDING_BIKE)
    return export_jdbc_into(i.bike, url, "CITIBIKE")
