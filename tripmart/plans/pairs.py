"""The bike-by-taxi trip fact and route statistics computed without it.

The trip fact pairs every landed bike row with every landed taxi row on the same
directed route (pick-up zone = bike start zone, drop-off zone = bike end zone) and with
every weather row on the bike's start date, kept as distinct
(time_id, weather_id, ride_id, taxi id, start, end, bike duration - taxi duration).
Its size is quadratic per route.

Every mean over the fact is linear in the trips: a route with m bike tuples and n taxi
rows gives m x n fact rows, each bike tuple appearing n times and each taxi row m times,
so

    sum(bike - taxi) = n * sum(bike) - m * sum(taxi)

(restricted to non-NULL durations on each side). ``pair_stats`` aggregates each side by
route (plus any bike-side grouping keys) with map-side partial aggregation, joins the
two small results and derives counts, sums and means. Durations are whole tenths of a
minute, so the sums are exact integers (``DECIMAL(38,0)``) and the result does not
depend on summation order.

``trip_fact`` materialises the pairs themselves when the rows are wanted. Busy routes
are salted: the pairs of a route with more than ``PAIRS_PER_TASK`` are cut into a grid of
bike buckets by taxi buckets, so no task produces more than about ``PAIRS_PER_TASK`` rows
and each trip is copied only along one side of the grid. The trips are sorted before they are
paired, never the pairs, so the space that a task needs besides its result follows the trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.session import checkpoint_root

ROUTE = ["start_locationid", "end_locationid"]

# Largest number of fact rows one join task should produce.
PAIRS_PER_TASK = 2_000_000

# Trips that one join task keeps in memory, to pair each trip of the other side with them.
HELD_PER_TASK = 1_000_000

# Largest number of rows of a per-route or per-date table that is broadcast.
SMALL_TABLE_ROWS = 2_000_000


def _tenths(c: Column) -> Column:
    return F.round(c * 10).cast("long")


def bike_side(bike: DataFrame, weather: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Distinct bike tuples of the fact: (time_id, weather_id, ride_id, start, end,
    duration[, extra...]) for landed bike rows with both regions and weather on the
    start date. A date with two weather rows gives two tuples."""
    extra = extra or []
    b = (bike.filter(F.col("start_region").isNotNull() & F.col("end_region").isNotNull())
         .select(F.to_date("started_at").alias("time_id"), "ride_id",
                 F.col("start_region").alias("start_locationid"),
                 F.col("end_region").alias("end_locationid"), "duration", *extra))
    w = weather.select(F.col("date").alias("time_id"), "weather_id", "PRCP")
    # Weather is one row per reported day; it is joined by hash on the date, which keeps
    # the plan valid however many days a load holds.
    joined = b.join(w, "time_id", "inner")
    return joined.select("time_id", "weather_id", "ride_id", *ROUTE, "duration", "PRCP", *extra).distinct()


def taxi_side(taxi: DataFrame, *further: Column) -> DataFrame:
    """Taxi rows of the fact: (yellowtaxi_trip_id, start, end, duration) and ``further`` columns."""
    return taxi.select("yellowtaxi_trip_id", F.col("PULocationID").alias("start_locationid"),
                       F.col("DOLocationID").alias("end_locationid"), "duration", *further)


def taxi_route_stats(taxi: DataFrame) -> DataFrame:
    """Per route: n taxi rows, nt with a duration, st = sum of their tenths."""
    return taxi_side(taxi).groupBy(*ROUTE).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("duration").alias("nt"),
        F.sum(_tenths(F.col("duration")).cast("decimal(38,0)")).alias("st"))


def bike_group_stats(bikes: DataFrame, keys: list[str]) -> DataFrame:
    """Per route and ``keys``: m bike tuples, mb with a duration, sb = sum of tenths."""
    return bikes.groupBy(*ROUTE, *keys).agg(
        F.count(F.lit(1)).alias("m"),
        F.count("duration").alias("mb"),
        F.sum(_tenths(F.col("duration")).cast("decimal(38,0)")).alias("sb"))


def combine(bike_stats: DataFrame, taxi_stats: DataFrame) -> DataFrame:
    """Joins per-route bike and taxi statistics into fact statistics:
    fact_rows (all pairs), diff_rows (pairs with a difference), diff_tenths (their sum)."""
    j = bike_stats.join(taxi_stats, ROUTE, "inner")
    d = F.col
    return j.select(
        *[c for c in bike_stats.columns if c not in ("m", "mb", "sb")],
        (d("m") * d("n")).alias("fact_rows"),
        (d("mb") * d("nt")).alias("diff_rows"),
        (F.coalesce(d("sb"), F.lit(0)).cast("decimal(38,0)") * d("nt").cast("decimal(38,0)")
         - F.coalesce(d("st"), F.lit(0)).cast("decimal(38,0)") * d("mb").cast("decimal(38,0)"))
        .cast("decimal(38,0)").alias("diff_tenths"))


def mean_diff(diff_tenths: Column, diff_rows: Column) -> Column:
    """Mean difference in minutes from a tenths sum and a count; NULL over no values."""
    return F.when(diff_rows > 0, diff_tenths.cast("double") / diff_rows.cast("double") / 10.0)


def pair_stats(bike: DataFrame, taxi: DataFrame, weather: DataFrame,
               keys: list[str] | None = None, extra: list[str] | None = None) -> DataFrame:
    """Fact statistics per route and ``keys`` (columns of the bike tuple); ``extra`` bike
    columns join the distinct tuple (as when the fact also carries them)."""
    keys = keys or []
    bikes = bike_side(bike, weather, extra)
    return combine(bike_group_stats(bikes, keys), taxi_route_stats(taxi))


def route_avg_duration_diff(bike: DataFrame, taxi: DataFrame, weather: DataFrame) -> DataFrame:
    """Mean bike-minus-taxi duration per directed route over the fact's rows."""
    s = pair_stats(bike, taxi, weather)
    return s.select(F.col("start_locationid").cast("int").alias("start_locationid"),
                    F.col("end_locationid").cast("int").alias("end_locationid"),
                    mean_diff(F.col("diff_tenths"), F.col("diff_rows")).alias("avg_duration_diff"))


# The pairs themselves ------------------------------------------------------------------

def _salted(bikes: DataFrame, taxis: DataFrame, pairs_per_task: int) -> tuple[DataFrame, DataFrame]:
    """Adds a ``salt`` column to both sides so that each (route, salt) yields about
    ``pairs_per_task`` pairs at most. A hot route's bikes are hashed into ``rows`` buckets and
    its taxis into ``cols``, near squares of the grid where both sides are large; a bike is
    copied to the cells of its row, a taxi to those of its column."""
    bcount = bikes.groupBy(*ROUTE).agg(F.count(F.lit(1)).alias("m"))
    tcount = taxis.groupBy(*ROUTE).agg(F.count(F.lit(1)).alias("n"))
    m, n = F.col("m").cast("double"), F.col("n").cast("double")
    edge = F.lit(pairs_per_task ** 0.5)
    plan = (bcount.join(tcount, ROUTE, "inner").filter(m * n > pairs_per_task)
            .select(*ROUTE,
                    F.ceil(m / F.greatest(edge, pairs_per_task / n)).alias("rows"),
                    F.ceil(n / F.greatest(edge, pairs_per_task / m)).alias("cols")))
    # One row per route with more pairs than one task should make; a route table is
    # bounded by the square of the zone count, and its size is checked before it is
    # shipped whole to every task.
    checkpoint_root(plan.sparkSession)
    hot = plan.checkpoint()
    hot_rows = hot.count()
    side = F.broadcast(hot) if hot_rows <= SMALL_TABLE_ROWS else hot

    rows, cols = (F.coalesce(c, F.lit(1)).cast("long") for c in ("rows", "cols"))
    ride = F.pmod(F.xxhash64("ride_id", "time_id", "weather_id", "duration"), rows)
    taxi = F.pmod(F.xxhash64("yellowtaxi_trip_id"), cols)
    along_row = F.sequence(ride * cols, ride * cols + cols - 1)
    along_column = F.sequence(taxi, taxi + (rows - 1) * cols, cols)
    b = bikes.join(side, ROUTE, "left").withColumn("salt", F.explode(along_row))
    t = taxis.join(side, ROUTE, "left").withColumn("salt", F.explode(along_column))
    return b.drop("rows", "cols"), t.drop("rows", "cols")


def trip_fact(bike: DataFrame, taxi: DataFrame, weather: DataFrame,
              pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """The trip fact rows (quadratic per route; salted against busy routes).

    The bike tuples are distinct and taxi ids are unique, and the difference determines
    the bike duration given the taxi row, so the join output is already distinct."""
    return fact_pairs(bike_side(bike, weather).drop("PRCP"), taxi_side(taxi), pairs_per_task)


def fact_pairs(bikes: DataFrame, taxis: DataFrame, pairs_per_task: int = PAIRS_PER_TASK,
               stored_by: str = "time_id") -> DataFrame:
    """The fact rows of given bike tuples and taxi rows, with any further taxi columns.

    Each task yields them in order of ``stored_by``, a column of either side. A write
    partitioned by that column then need not sort the pairs, which are far more than the trips."""
    further = [c for c in taxis.columns if c not in (*ROUTE, "yellowtaxi_trip_id", "duration")]
    b, t = _salted(bikes, taxis, pairs_per_task)
    t = t.select(*ROUTE, "salt", "yellowtaxi_trip_id", F.col("duration").alias("taxi_duration"), *further)
    pairs = _paired_in_order(*((b, t) if stored_by in b.columns else (t, b)), stored_by)
    return pairs.select(
        "time_id", "weather_id", F.col("ride_id").alias("citibike_trip_id"),
        "yellowtaxi_trip_id",
        F.col("start_locationid").cast("int").alias("start_locationID"),
        F.col("end_locationid").cast("int").alias("end_locationID"),
        (F.col("duration") - F.col("taxi_duration")).alias("duration_diff"), *further)


def _paired_in_order(ordered: DataFrame, held: DataFrame, first: str) -> DataFrame:
    """Joins two salted sides; each task goes through ``ordered`` by ``first`` and holds its part of ``held``."""
    keys = [*ROUTE, "salt"]
    tasks, rows = int(ordered.sparkSession.conf.get("spark.sql.shuffle.partitions")), held.count()
    spread = (ordered.repartition(*keys) if rows <= HELD_PER_TASK
              else ordered.repartition(max(tasks, -(-rows // HELD_PER_TASK)), *keys))
    # Spark drops a plain sort below a join. Numbering equal rows, of which the fact takes one,
    # sorts by the columns in this order, and the join keeps it. Trips of equal duration come
    # together, as their differences repeat and so take little space.
    rest = sorted(set(ordered.columns) - {first, *keys}, key=lambda c: ("duration" not in c, c))
    equal = Window.partitionBy(first, *keys, *rest).orderBy(first)
    once = spread.withColumn("copy", F.row_number().over(equal)).where("copy = 1").drop("copy")
    return once.join(held.hint("shuffle_hash"), keys, "inner")
