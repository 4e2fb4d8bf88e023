"""Care of the landing tables: loading months of taxi files in one go, merging small files,
and landing quarantined trips once they can be repaired.

The tables are kept in a ``Ledger``, so each job takes effect as a whole or not at all.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart import schemas
from tripmart.functions.time import with_duration_minutes
from tripmart.jobs import landing
from tripmart.jobs.updates import MONTH
from tripmart.operators import spatial
from tripmart.operators.rows import dense_row_ids
from tripmart.sinks.ledger import Ledger
from tripmart.sinks.warehouse import conform_by_name

TAXI, BIKE, QUARANTINE = "landing/yellow_taxi", "landing/citibike", "quarantine/citibike"
TAXI_BY_MONTH = T.StructType([*schemas.LANDING_TAXI.fields, T.StructField(MONTH, T.StringType())])
REJECTED_BIKE = T.StructType([*schemas.RAW_BIKE.fields, T.StructField("rule", T.StringType())])
ROWS_PER_FILE = 500_000


# Months of taxi files -------------------------------------------------------------------

def backfill_taxi_months(tables: Ledger, files: str) -> DataFrame:
    """Loads monthly taxi files, whose names hold their month as 'yyyy-MM', and returns the
    landing table with ``source_month``.

    Columns are matched by name ignoring case, whatever their order and number types; a missing
    one is NULL. All file footers are read first: a column that the table lacks in any file
    raises ``UnknownColumnError`` before anything is written. The months then appear together
    and replace earlier loads of the same months.
    """
    spark, alike = tables.spark, {}
    for file in sorted(spark.read.parquet(files).inputFiles()):
        alike.setdefault(spark.read.parquet(file).schema.json(), []).append(file)
    columns = T.StructType(TAXI_BY_MONTH.fields[1:])
    # Part files have long random names, which may hold such digits too, but within more of them.
    month = F.regexp_extract("_metadata.file_path", r"(?<![0-9a-f-])(\d{4}-\d{2})(?![0-9a-f-])", 1)
    rows = None
    for paths in alike.values():
        read = spark.read.parquet(*paths)
        timed = with_duration_minutes(read.select("*", month.alias(MONTH)), F.col("tpep_pickup_datetime"),
                                      F.col("tpep_dropoff_datetime"), "duration")
        part = conform_by_name(timed, columns)
        rows = part if rows is None else rows.unionByName(part)
    last = tables.read(TAXI, schemas.LANDING_TAXI).agg(F.max("yellowtaxi_trip_id")).first()[0]
    numbered = dense_row_ids(rows, "yellowtaxi_trip_id", 0 if last is None else last + 1)
    added = tables.write(numbered.select(*TAXI_BY_MONTH.names), TAXI, MONTH)
    months = {p.split("/")[1] for p in added}
    replaced = [p for p in tables.parts(TAXI) if p.split("/")[-1] in months]
    tables.publish(f"backfill {uuid.uuid4().hex}", {TAXI: added}, {TAXI: replaced})
    return tables.read(TAXI, TAXI_BY_MONTH)


# Small files ----------------------------------------------------------------------------

def compact(tables: Ledger, table: str, schema: T.StructType, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Merges the files of a table into at most 1 + rows / ``rows_per_file``.

    Readers see the old files until the new ones replace them in one step. Rows that others
    add meanwhile are in parts of their own and stay. Files are joined whole, without a
    shuffle; a table with few files already is left as it is.
    """
    parts = tables.parts(table)
    rows = tables.rows(table, parts, schema)
    most = 1 + rows.count() // rows_per_file
    if len(rows.inputFiles()) > most:
        merged = tables.write(rows.coalesce(most), table)
        tables.publish(f"compaction {uuid.uuid4().hex}", {table: merged}, {table: parts})


# Quarantined bike trips -----------------------------------------------------------------

def _repaired_time(text: Column) -> Column:
    """Times written with a T, or as month/day/year hour:minute, in the form that lands."""
    american = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})\z"
    two = [F.lpad(F.regexp_extract(text, american, g), 2, "0") for g in (1, 2, 4, 5)]
    return (F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?\z"), F.translate(text, "T", " "))
            .when(text.rlike(american), F.format_string("%s-%s-%s %s:%s:00", F.regexp_extract(text, american, 3), *two))
            .otherwise(text))


def replay_quarantine(tables: Ledger, index: spatial.GridIndex) -> DataFrame:
    """Repairs quarantined bike trips and lands those that then pass; returns the rows landed.

    Station names are cut to the longest text that the warehouse holds and two further ways to
    write a time are understood. What still breaks a rule stays in quarantine as it was. Both
    tables change in one step, so no trip is ever in both or in neither.
    """
    parts, columns = tables.parts(QUARANTINE), schemas.RAW_BIKE.names
    held = tables.rows(QUARANTINE, parts, REJECTED_BIKE).withColumn("_held", F.struct(*REJECTED_BIKE.names))
    names = {c: F.substring(c, 1, schemas.MAX_TEXT_LENGTH) for c in ("start_station_name", "end_station_name")}
    times = {c: _repaired_time(F.col(c)) for c in ("started_at", "ended_at")}
    checked = landing.bike_checks(held.withColumns(names | times))
    passes = ~F.col("__bad_time") & ~F.col("__too_long")
    landed = tables.write(landing.bike_rows(checked.where(passes).select(*columns), index).landed, BIKE)
    rest = tables.write(checked.where(~passes).select("_held.*"), QUARANTINE)
    tables.publish(f"replay {uuid.uuid4().hex}", {BIKE: landed, QUARANTINE: rest}, {QUARANTINE: parts})
    return tables.rows(BIKE, landed, schemas.LANDING_BIKE)
