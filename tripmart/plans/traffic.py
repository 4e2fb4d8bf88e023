"""Trips compared in time: the nearest taxi trip of each bike trip, and trips under way at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions.time import elapsed_micros
from tripmart.plans.inputs import load
from tripmart.plans.pairs import ROUTE

#: Hours of a route that one task merges at least.
SLICE_HOURS = 1


def nearest_in_time(rows: DataFrame, others: DataFrame, keys: list[str], at: str, values: list[str],
                    slice_hours: int = SLICE_HOURS) -> DataFrame:
    """Each row of ``rows`` with what ``others`` hold at the nearest time for the same ``keys``.

    ``others`` has one row per ``keys`` and time (columns ``at`` and ``values``). The result has
    the columns of ``rows`` and the structs ``earlier`` and ``later`` (``at`` and ``values``):
    the closest of ``others`` at or before, and at or after, the time ``at`` of the row; null
    where there is none. Null keys match nothing and their rows are left out.

    Both sides are merged in time order within slices of a few hours, so a busy key is spread
    over many tasks. Each slice also gets the last entry before it and the first one after
    it, found among one row per slice.
    """
    days = F.unix_date(F.to_date(at)).cast("long")
    piece = F.floor((days * 24 + F.hour(at)) / slice_hours).alias("_slice")
    entry = F.struct(at, *values)
    known = F.lit(True)
    for key in keys:
        known = known & F.col(key).isNotNull()
    mine = rows.where(known).select(*keys, piece, F.col(at).alias("_at"), F.struct(*rows.columns).alias("_row"))
    theirs = others.where(known).select(*keys, piece, F.col(at).alias("_at"), entry.alias("_other"))
    both = mine.unionByName(theirs, allowMissingColumns=True)

    slices = both.groupBy(*keys, "_slice").agg(F.min("_other").alias("_first"), F.max("_other").alias("_last"))
    # All frames end at the current row, and those that look ahead run backwards: a frame that
    # begins there and reaches to the end is read again for every row.
    earlier, later = (Window.partitionBy(*keys).orderBy(o).rowsBetween(Window.unboundedPreceding, -1) for o in ("_slice", F.desc("_slice")))
    edges = slices.select(
        *keys, "_slice", F.last("_last", ignorenulls=True).over(earlier).alias("_before"),
        F.last("_first", ignorenulls=True).over(later).alias("_after"))

    # Rows of one moment are peers, so an entry of the same moment counts both ways.
    upto, onward = (Window.partitionBy(*keys, "_slice").orderBy(o).rangeBetween(Window.unboundedPreceding, Window.currentRow)
                    for o in ("_at", F.desc("_at")))
    merged = (both.join(edges, [*keys, "_slice"])
              .withColumn("earlier", F.coalesce(F.last("_other", ignorenulls=True).over(upto), F.col("_before")))
              .withColumn("later", F.coalesce(F.last("_other", ignorenulls=True).over(onward), F.col("_after"))))
    return merged.where("_row is not null").select("_row.*", "earlier", "later")


def nearest_taxis(bike: DataFrame, taxi: DataFrame) -> DataFrame:
    """Landed bike rows with the taxi trips of their route that started closest in time, before
    or after; all of them where several are equally close. Repeated bike rows stay."""
    # Taxi trips that start together are one entry, so neither side ever makes pairs.
    starts = taxi.groupBy(F.col("PULocationID").alias(ROUTE[0]), F.col("DOLocationID").alias(ROUTE[1]),
                          F.col("tpep_pickup_datetime").alias("started_at")).agg(
        F.count("duration").alias("n"), F.sum(F.round(F.col("duration") * 10).cast("long")).alias("tenths"))
    trips = bike.select("ride_id", "started_at", F.col("start_region").alias(ROUTE[0]),
                        F.col("end_region").alias(ROUTE[1]), F.col("duration").alias("bike_duration"))

    def away(side: str) -> Column:
        return F.abs(elapsed_micros(F.col("started_at"), F.col(f"{side}.started_at")))

    near = nearest_in_time(trips, starts, ROUTE, "started_at", ["n", "tenths"]).where(
        "earlier is not null or later is not null").withColumn("apart", F.least(away("earlier"), away("later")))

    def total(field: str) -> Column:
        first = F.when(away("earlier") == F.col("apart"), F.col(f"earlier.{field}"))
        # At distance 0 both sides are the same entry.
        second = F.when((away("later") == F.col("apart")) & (F.coalesce(away("earlier"), F.lit(-1)) != 0), F.col(f"later.{field}"))
        return F.coalesce(first, F.lit(0)) + F.coalesce(second, F.lit(0))

    mean = F.when(total("n") > 0, total("tenths") / total("n") / 10)
    return near.select("ride_id", "started_at", *[F.col(c).cast("int").alias(c) for c in ROUTE], "bike_duration",
                       mean.alias("taxi_duration"), (F.col("bike_duration") - mean).alias("duration_diff"),
                       (F.col("apart") / 1e6).alias("seconds_apart"))


def nearest_taxi_trip(spark: SparkSession, folder: str) -> DataFrame:
    """How much longer each bike trip took than the taxi trip on its route that met like traffic."""
    i = load(spark, folder)
    return nearest_taxis(i.bike, i.taxi)


def peaks(trips: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """The largest number of ``trips`` under way at one moment of each date, per ``keys``, as
    ``peak``, and ``peak_at``, the first such moment.

    A trip is under way from its start, inclusive, to its end, exclusive, on every date that
    it touches. Starts and ends become changes of the count, summed per moment before they
    move. Each date is then swept on its own, from the number under way at midnight, which
    comes from one total per date.
    """
    going = trips.where(F.col(start) < F.col(end))
    steps = going.select(*keys, F.explode(F.array(
        F.struct(F.col(start).alias("at"), F.lit(1).alias("step")), F.struct(F.col(end).alias("at"), F.lit(-1).alias("step")))).alias("x"))
    moments = steps.groupBy(*keys, F.col("x.at").alias("at")).agg(F.sum("x.step").alias("step")).withColumn("date", F.to_date("at"))

    dates = Window.partitionBy(*keys).orderBy("date")
    totals = moments.groupBy(*keys, "date").agg(F.sum("step").alias("change")).select(
        *keys, "date", (F.sum("change").over(dates) - F.col("change")).alias("carried"),
        F.sum("change").over(dates).alias("left"), F.lead("date").over(dates).alias("next"))
    midnights = totals.select(*keys, "date", F.col("carried").alias("step"))
    # Dates without any start or end, which long trips pass through.
    passed = totals.where("left > 0 and next > date_add(date, 1)").select(
        *keys, F.explode(F.sequence(F.date_add("date", 1), F.date_sub("next", 1))).alias("date"), F.col("left").alias("step"))
    base = midnights.unionByName(passed).withColumn("at", F.col("date").cast("timestamp_ntz"))

    sweep = Window.partitionBy(*keys, "date").orderBy("at")
    under_way = (moments.unionByName(base).groupBy(*keys, "date", "at").agg(F.sum("step").alias("step"))
                 .withColumn("n", F.sum("step").over(sweep)))
    best = under_way.groupBy(*keys, "date").agg(F.max("n").alias("peak"), F.min_by("at", F.struct(-F.col("n"), "at")).alias("peak_at"))
    return best.where("peak > 0")


def peak_trips_under_way(spark: SparkSession, folder: str) -> DataFrame:
    """The most bikes and the most taxis on the road at once on each date."""
    i = load(spark, folder)
    rides = i.bike_timed.groupBy("ride_id").agg(F.min("started_at").alias("start"), F.max("ended_at").alias("end"))
    taxis = i.raw_taxi.distinct().select(F.col("tpep_pickup_datetime").alias("start"), F.col("tpep_dropoff_datetime").alias("end"))
    trips = rides.select(F.lit("bike").alias("mode"), "start", "end").unionByName(taxis.select(F.lit("taxi").alias("mode"), "start", "end"))
    return peaks(trips, ["mode"], "start", "end").select("date", "mode", "peak", "peak_at")
