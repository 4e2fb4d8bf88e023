"""How bikes and taxis are used: daily and hourly counts, stations, fares, speeds, the
taxi travel network and a taxi duration model.

Each query takes ``(spark, folder)`` with the raw tables in ``folder``; counts use the
landed rows (after quarantine) unless stated otherwise, repeats counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions.time import hour_of, minutes_exact
from tripmart.plans.inputs import load
from tripmart.session import checkpoint_root


def _daily(spark: SparkSession, folder: str) -> DataFrame:
    i = load(spark, folder)
    b = i.bike_timed.groupBy(F.to_date("started_at").alias("date")).agg(
        F.count(F.lit(1)).alias("bike_trips"))
    t = i.taxi.groupBy(F.to_date("tpep_pickup_datetime").alias("date")).agg(
        F.count(F.lit(1)).alias("taxi_trips"))
    w = i.weather.groupBy("date").agg(F.avg("PRCP").alias("prcp"), F.avg("TAVG").alias("tavg"))
    days = b.join(t, "date", "full")
    return days.join(w, "date", "left").select(
        "date", F.coalesce("bike_trips", F.lit(0)).cast("long").alias("bike_trips"),
        F.coalesce("taxi_trips", F.lit(0)).cast("long").alias("taxi_trips"), "prcp", "tavg")


def daily_trips_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Bike and taxi trips per day with that day's mean precipitation and temperature."""
    return _daily(spark, folder)


def daily_weather_usage_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation across days between daily trips of each mode and each weather
    measure, over days where the measure is known."""
    d = _daily(spark, folder)
    long = d.select("date", F.explode(F.array(
        F.struct(F.lit("bike").alias("mode"), F.lit("prcp").alias("measure"),
                 F.col("bike_trips").cast("double").alias("trips"), F.col("prcp").alias("value")),
        F.struct(F.lit("bike").alias("mode"), F.lit("tavg").alias("measure"),
                 F.col("bike_trips").cast("double").alias("trips"), F.col("tavg").alias("value")),
        F.struct(F.lit("taxi").alias("mode"), F.lit("prcp").alias("measure"),
                 F.col("taxi_trips").cast("double").alias("trips"), F.col("prcp").alias("value")),
        F.struct(F.lit("taxi").alias("mode"), F.lit("tavg").alias("measure"),
                 F.col("taxi_trips").cast("double").alias("trips"), F.col("tavg").alias("value")),
    )).alias("r")).select("r.*").filter(F.col("value").isNotNull())
    g = long.groupBy("mode", "measure").agg(
        F.count(F.lit(1)).alias("days"),
        F.corr("trips", "value").alias("c"),
        F.stddev_pop("trips").alias("st"), F.stddev_pop("value").alias("sv"))
    defined = (F.col("days") >= 2) & (F.col("st") > 0) & (F.col("sv") > 0)
    return g.select("mode", "measure", F.when(defined, F.col("c")).alias("correlation"),
                    F.col("days").cast("long"))


def hourly_trips_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Trips starting per zone and clock hour, bikes and taxis side by side."""
    i = load(spark, folder)
    b = i.bike.select(hour_of("started_at").alias("hour"), F.col("start_region").alias("zone"),
                      F.lit("bike").alias("mode"))
    t = i.taxi.select(hour_of("tpep_pickup_datetime").alias("hour"),
                      F.col("PULocationID").alias("zone"), F.lit("taxi").alias("mode"))
    return b.unionByName(t).groupBy("hour", "zone", "mode").agg(F.count(F.lit(1)).alias("trips"))


def approx_distinct_stations_per_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct start stations per start zone (HyperLogLog++, 2% error)."""
    i = load(spark, folder)
    b = i.bike.filter(F.col("start_station_id").isNotNull())
    return b.groupBy("start_region").agg(
        F.approx_count_distinct("start_station_id", 0.02).cast("long").alias("stations"),
        F.count(F.lit(1)).alias("trips"))


# Reference SQL (DuckDB dialect, tables as views under their names) for taxi_od_matrix.
TAXI_OD_MATRIX_SQL = """
SELECT CAST(PULocationID AS BIGINT) AS PULocationID, CAST(DOLocationID AS BIGINT) AS DOLocationID,
       COUNT(*) AS trips,
       AVG(CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END) AS avg_fare,
       AVG(CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END) AS avg_distance,
       SUM(CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END) AS revenue
FROM taxi_trips
GROUP BY 1, 2
"""

# Reference SQL for taxi_fare_per_minute_by_zone.
TAXI_FARE_PER_MINUTE_SQL = """
SELECT CAST(PULocationID AS BIGINT) AS PULocationID,
       SUM(fare_amount) / (SUM(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60000000.0)
           AS fare_per_minute,
       COUNT(*) AS trips
FROM taxi_trips
WHERE tpep_dropoff_datetime > tpep_pickup_datetime AND fare_amount > 0
GROUP BY 1
"""


def taxi_od_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, mean fare, mean distance and revenue per pick-up and drop-off zone pair."""
    i = load(spark, folder)
    t = i.raw_taxi
    return t.groupBy(F.col("PULocationID").cast("long").alias("PULocationID"),
                     F.col("DOLocationID").cast("long").alias("DOLocationID")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("avg_fare"),
        F.avg("trip_distance").alias("avg_distance"), F.sum("total_amount").alias("revenue"))


def taxi_fare_per_minute_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Fare per minute of riding for taxi trips picked up in each zone."""
    i = load(spark, folder)
    t = i.raw_taxi.filter((F.col("tpep_dropoff_datetime") > F.col("tpep_pickup_datetime"))
                          & (F.col("fare_amount") > 0))
    mins = minutes_exact("tpep_pickup_datetime", "tpep_dropoff_datetime")
    g = t.groupBy(F.col("PULocationID").cast("long").alias("PULocationID")).agg(
        F.sum("fare_amount").alias("fare"), F.sum(mins).alias("minutes"),
        F.count(F.lit(1)).alias("trips"))
    return g.select("PULocationID", (F.col("fare") / F.col("minutes")).alias("fare_per_minute"), "trips")


def bike_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips that return to their start station, per station, with mean duration."""
    i = load(spark, folder)
    b = i.bike_timed.filter(F.col("start_station_id").isNotNull()
                            & (F.col("start_station_id") == F.col("end_station_id")))
    return b.groupBy(F.col("start_station_id").alias("station_id")).agg(
        F.count(F.lit(1)).alias("round_trips"), F.avg("duration").alias("avg_duration"))


def zone_net_bike_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Bikes leaving and arriving per zone and day, and the net change."""
    i = load(spark, folder)
    b = i.bike
    dep = (b.filter(F.col("start_region").isNotNull())
           .groupBy(F.to_date("started_at").alias("date"), F.col("start_region").alias("zone"))
           .agg(F.count(F.lit(1)).alias("departures")))
    arr = (b.filter(F.col("end_region").isNotNull())
           .groupBy(F.to_date("ended_at").alias("date"), F.col("end_region").alias("zone"))
           .agg(F.count(F.lit(1)).alias("arrivals")))
    j = dep.join(arr, ["date", "zone"], "full")
    d = F.coalesce("departures", F.lit(0)).cast("long")
    a = F.coalesce("arrivals", F.lit(0)).cast("long")
    return j.select("date", F.col("zone").cast("int"), d.alias("departures"), a.alias("arrivals"),
                    (a - d).alias("net"))


def station_daily_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Trips starting and ending at each station per day."""
    i = load(spark, folder)
    b = i.bike_timed
    s = (b.filter(F.col("start_station_id").isNotNull())
         .groupBy(F.to_date("started_at").alias("date"), F.col("start_station_id").alias("station_id"))
         .agg(F.count(F.lit(1)).alias("starts")))
    e = (b.filter(F.col("end_station_id").isNotNull())
         .groupBy(F.to_date("ended_at").alias("date"), F.col("end_station_id").alias("station_id"))
         .agg(F.count(F.lit(1)).alias("ends")))
    j = s.join(e, ["date", "station_id"], "full")
    return j.select("date", "station_id", F.coalesce("starts", F.lit(0)).cast("long").alias("starts"),
                    F.coalesce("ends", F.lit(0)).cast("long").alias("ends"))


def station_rebalancing_need(spark: SparkSession, folder: str) -> DataFrame:
    """Bikes taken and returned per station and hour, the net number taken since midnight and
    its peak: the bikes a station lacks if it starts the day empty."""
    return rebalancing_need(load(spark, folder).bike_timed)


def rebalancing_need(rides: DataFrame) -> DataFrame:
    """``station_rebalancing_need`` over landed rides. A ride reported twice takes its bike
    once, and returns it at the latest end reported."""
    taken = rides.select("ride_id", F.col("start_station_id").alias("station_id"), F.col("started_at").alias("at"),
                         F.lit(1).alias("taken"), F.lit(0).alias("returned")).distinct()
    ends = rides.select("ride_id", F.col("end_station_id").alias("station_id"), F.col("ended_at").alias("at"),
                        F.lit(0).alias("taken"), F.lit(1).alias("returned")).distinct()
    last = F.max("at").over(Window.partitionBy("ride_id"))
    returned = ends.withColumn("last", last).filter("at = last").drop("last")
    hours = (taken.union(returned).filter(F.col("station_id").isNotNull())
             .groupBy(F.to_date("at").alias("date"), F.hour("at").alias("hour"), "station_id")
             .agg(F.sum("taken").alias("taken"), F.sum("returned").alias("returned")))
    day = Window.partitionBy("station_id", "date")  # at most 24 rows
    net = F.sum(F.col("taken") - F.col("returned")).over(day.orderBy("hour"))
    return hours.withColumn("net_taken", net).withColumn(
        "day_need", F.greatest(F.max("net_taken").over(day), F.lit(0).cast("long")))


def taxi_speed_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Taxi rows whose distance and time imply over 100 mph, or no positive time."""
    i = load(spark, folder)
    t = i.raw_taxi.filter(F.col("trip_distance") > 0)
    positive = F.col("tpep_dropoff_datetime") > F.col("tpep_pickup_datetime")
    hours = minutes_exact("tpep_pickup_datetime", "tpep_dropoff_datetime") / 60.0
    mph = F.when(positive, F.col("trip_distance") / hours)
    out = t.select(F.col("VendorID").cast("long"), "tpep_pickup_datetime", "tpep_dropoff_datetime",
                   F.col("PULocationID").cast("long"), F.col("DOLocationID").cast("long"),
                   "trip_distance", mph.alias("mph"))
    return out.filter(F.col("mph").isNull() | (F.col("mph") > 100))


def bike_duration_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Landed bike trips per kind of bike and five-minute duration bucket (negative
    durations in bucket -5, two hours or more in bucket 120)."""
    i = load(spark, folder)
    d = F.col("duration")
    bucket = (F.when(d < 0, F.lit(-5)).when(d >= 120, F.lit(120))
              .otherwise((F.floor(d / 5) * 5).cast("int")))
    return (i.bike_timed.filter(d.isNotNull())
            .groupBy("rideable_type", bucket.cast("int").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("trips")))


# Taxi travel network --------------------------------------------------------------------

DAMPING = 0.85
PAGERANK_TOL = 1e-10
PAGERANK_MAX_ITER = 400
CHECK_EVERY = 10


def pagerank(edges: DataFrame, damping: float = DAMPING, tol: float = PAGERANK_TOL,
             max_iter: int = PAGERANK_MAX_ITER) -> DataFrame:
    """Weighted PageRank by power iteration over an edge table (src, dst, w).

    Every node gets (1-d)/N plus d times the weight-proportional share of its
    in-neighbours' rank; rank held by nodes without outgoing weight is spread evenly.
    Each step joins the rank vector (one row per node, broadcast) to the edge list and
    aggregates by destination; the mass of nodes without outgoing weight travels on a
    pseudo-edge to node NULL, so one aggregation yields both. Lineage is cut with a
    checkpoint every ``CHECK_EVERY`` steps, where the largest relative change is
    measured against ``tol``."""
    spark = edges.sparkSession
    checkpoint_root(spark)
    nodes = (edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node")))
             .distinct())
    pos = edges.filter(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(F.sum("w").alias("w"))
    out_w = pos.groupBy("src").agg(F.sum("w").alias("out"))
    links = pos.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p"))
    dangling = (nodes.join(out_w, nodes["node"] == out_w["src"], "left_anti")
                .select(F.col("node").alias("src"), F.lit(None).cast("long").alias("dst"),
                        F.lit(1.0).alias("p")))
    # A zero-weight self link keeps every node in the aggregate, in-links or not.
    keep = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("p"))
    links = links.unionByName(dangling).unionByName(keep).checkpoint()
    n = nodes.count()
    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank")).checkpoint()
    previous = ranks
    everything = Window.partitionBy()
    for step in range(1, max_iter + 1):
        # The previous vector is referenced once per step, so the chained plan grows
        # linearly between checkpoints.
        flow = (links.join(F.broadcast(ranks.withColumnRenamed("node", "src")), "src")
                .groupBy("dst").agg(F.sum(F.col("rank") * F.col("p")).alias("inflow")))
        lost = F.sum(F.when(F.col("dst").isNull(), F.col("inflow")).otherwise(0.0)).over(everything)
        ranks = (flow.withColumn("lost", lost).filter(F.col("dst").isNotNull())
                 .select(F.col("dst").alias("node"),
                         ((1 - damping) / n + damping * (F.col("inflow") + F.col("lost") / n)).alias("rank")))
        if step % CHECK_EVERY == 0 or step == max_iter:
            ranks = ranks.checkpoint()
            change = (ranks.join(previous.withColumnRenamed("rank", "old"), "node")
                      .agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank"))).first()[0])
            previous = ranks
            if change is not None and change < tol:
                break
    return ranks


def zone_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of zones in the taxi network, edges weighted by trips between zones."""
    i = load(spark, folder)
    t = i.raw_taxi.select(F.col("PULocationID").cast("long").alias("src"),
                          F.col("DOLocationID").cast("long").alias("dst"))
    edges = t.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("w"))
    return pagerank(edges).select(F.col("node").alias("location_id"), "rank")


# Taxi duration model -----------------------------------------------------------------------

SHRINK = 5.0


def taxi_duration_model(spark: SparkSession, folder: str) -> DataFrame:
    """Expected taxi duration per (route, pick-up hour of day, wet or dry day).

    A hierarchical shrinkage estimator fitted with aggregations: the mean of a cell is
    pulled towards the mean of its pick-up zone at that hour, which is pulled towards the
    city-wide mean for the hour, each with weight ``SHRINK`` pseudo-trips. Routes with
    few taxi trips thus get a stable estimate to set against bike durations. Every trip
    with a positive duration counts; days without a rain reading are a band of their own."""
    i = load(spark, folder)
    t = i.taxi.filter(F.col("duration") > 0)
    w = i.weather.groupBy("date").agg(F.max("PRCP").alias("prcp"))
    t = t.withColumn("date", F.to_date("tpep_pickup_datetime")).join(w, "date", "left")
    cells = t.select(F.col("PULocationID").alias("start_locationid"),
                     F.col("DOLocationID").alias("end_locationid"),
                     F.hour("tpep_pickup_datetime").alias("hour"),
                     F.when(F.col("prcp") > 0, "wet").when(F.col("prcp").isNotNull(), "dry")
                     .otherwise("unknown").alias("band"), "duration")
    hour = cells.groupBy("hour", "band").agg(F.sum("duration").alias("hs"), F.count(F.lit(1)).alias("hn"))
    zone = cells.groupBy("start_locationid", "hour", "band").agg(
        F.sum("duration").alias("zs"), F.count(F.lit(1)).alias("zn"))
    cell = cells.groupBy("start_locationid", "end_locationid", "hour", "band").agg(
        F.sum("duration").alias("s"), F.count(F.lit(1)).alias("trips"))
    k = F.lit(SHRINK)
    hour_mean = F.col("hs") / F.col("hn")
    zone_mean = (F.col("zs") + k * hour_mean) / (F.col("zn") + k)
    j = cell.join(zone, ["start_locationid", "hour", "band"]).join(hour, ["hour", "band"])
    return j.select(
        F.col("start_locationid").cast("int"), F.col("end_locationid").cast("int"),
        F.col("hour").cast("int"), "band", F.col("trips").cast("long"),
        (F.col("s") / F.col("trips")).alias("mean_duration"),
        ((F.col("s") + k * zone_mean) / (F.col("trips") + k)).alias("expected_duration"))
