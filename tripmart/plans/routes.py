"""Route-level comparisons of bike and taxi durations.

Every query here takes ``(spark, folder)``: the folder holds the raw tables
(``bike_trips``, ``taxi_trips``, ``taxi_zones``, ``weather_daily`` as Parquet). Means
over the trip fact are computed from per-route aggregates of each side (see
``tripmart.plans.pairs``), so their cost is linear in the trips however many pairs the
fact would hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.plans import pairs
from tripmart.plans.inputs import load
from tripmart.plans.maps import zone_adjacency

ROUTE = pairs.ROUTE


def _route_cols() -> list:
    return [F.col("start_locationid").cast("int").alias("start_locationid"),
            F.col("end_locationid").cast("int").alias("end_locationid")]


def route_avg_duration_diff(spark: SparkSession, folder: str) -> DataFrame:
    """For each directed route, how many minutes longer a bike trip takes than a taxi
    trip on average over the trip fact (the warehouse's analytical query)."""
    i = load(spark, folder)
    return pairs.route_avg_duration_diff(i.bike, i.taxi, i.weather)


def route_trip_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bike trips (distinct landed rows with both zones), taxi trips and bike-taxi pairs
    on every directed route present on either side."""
    i = load(spark, folder)
    bikes = (i.bike.filter(F.col("start_region").isNotNull() & F.col("end_region").isNotNull())
             .distinct()
             .groupBy(F.col("start_region").alias("start_locationid"),
                      F.col("end_region").alias("end_locationid"))
             .agg(F.count(F.lit(1)).alias("bike_trips")))
    taxis = (i.taxi.groupBy(F.col("PULocationID").alias("start_locationid"),
                            F.col("DOLocationID").alias("end_locationid"))
             .agg(F.count(F.lit(1)).alias("taxi_trips")))
    j = bikes.join(taxis, ROUTE, "full")
    b = F.coalesce(F.col("bike_trips"), F.lit(0)).cast("long")
    t = F.coalesce(F.col("taxi_trips"), F.lit(0)).cast("long")
    return j.select(*_route_cols(), b.alias("bike_trips"), t.alias("taxi_trips"),
                    (b * t).alias("pairs"))


def top_routes_by_pairs(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` routes contributing most rows to the trip fact, ranked 1..k."""
    i = load(spark, folder)
    s = pairs.pair_stats(i.bike, i.taxi, i.weather)
    top = (s.select(*_route_cols(), F.col("fact_rows").cast("long").alias("fact_rows"))
           .orderBy(F.desc("fact_rows"), "start_locationid", "end_locationid")
           .limit(k))
    # The window runs over the k rows that survived the distributed top-k.
    w = Window.orderBy(F.desc("fact_rows"), "start_locationid", "end_locationid")
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "start_locationid", "end_locationid", "fact_rows")


def _gap(stats: DataFrame, keys: list) -> DataFrame:
    return stats.select(
        *keys,
        pairs.mean_diff(F.col("diff_tenths"), F.col("diff_rows")).alias("avg_duration_diff"),
        F.col("fact_rows").cast("long").alias("fact_rows"))


def route_gap_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Mean bike-minus-taxi difference per route and bike start date."""
    i = load(spark, folder)
    bikes = pairs.bike_side(i.bike, i.weather)
    s = pairs.combine(pairs.bike_group_stats(bikes, ["time_id"]), pairs.taxi_route_stats(i.taxi))
    return _gap(s, ["time_id", *_route_cols()])


def weather_band(prcp) -> F.Column:
    return (F.when(prcp.isNull(), F.lit("unknown"))
            .when(prcp > 0, F.lit("wet")).otherwise(F.lit("dry")))


def route_gap_by_weather_band(spark: SparkSession, folder: str) -> DataFrame:
    """Mean bike-minus-taxi difference per route on wet, dry and unknown days, the band
    taken from the weather row each fact row refers to."""
    i = load(spark, folder)
    bikes = pairs.bike_side(i.bike, i.weather).withColumn("band", weather_band(F.col("PRCP")))
    s = pairs.combine(pairs.bike_group_stats(bikes, ["band"]), pairs.taxi_route_stats(i.taxi))
    return _gap(s, [*_route_cols(), "band"])


def _by_bike_attribute(spark: SparkSession, folder: str, column: str) -> DataFrame:
    i = load(spark, folder)
    bikes = pairs.bike_side(i.bike, i.weather, extra=[column])
    s = pairs.combine(pairs.bike_group_stats(bikes, [column]), pairs.taxi_route_stats(i.taxi))
    return _gap(s, [*_route_cols(), column])


def route_gap_by_member_type(spark: SparkSession, folder: str) -> DataFrame:
    """Mean bike-minus-taxi difference per route, split by member or casual rider."""
    return _by_bike_attribute(spark, folder, "member_casual")


def route_gap_by_rideable_type(spark: SparkSession, folder: str) -> DataFrame:
    """Mean bike-minus-taxi difference per route, split by kind of bike."""
    return _by_bike_attribute(spark, folder, "rideable_type")


def route_gap_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Mean bike-minus-taxi difference per route and hour of day at which the bike starts."""
    i = load(spark, folder)
    bike = i.bike.withColumn("hour", F.hour("started_at"))
    s = pairs.pair_stats(bike, i.taxi, i.weather, keys=["hour"], extra=["hour"])
    return _gap(s, [*_route_cols(), "hour"])


def neighbourhood_route_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Mean bike-minus-taxi difference between every two zones taken with the zones next to
    them, so that routes with few trips of their own get a figure too."""
    i = load(spark, folder)
    zones = i.raw_zones.filter(F.col("LocationID").isNotNull()).select("LocationID", "LocationID").toDF("zone", "member")
    next_to = zone_adjacency(spark, folder).select("zone_a", "zone_b")
    # At most one row per pair of touching zones of the map, which is fixed in size.
    around = zones.union(next_to).union(next_to.select("zone_b", "zone_a")).distinct().checkpoint()
    s = pairs.pair_stats(i.bike, i.taxi, i.weather)
    start = around.toDF("from_zone", "start_locationid")
    end = around.toDF("to_zone", "end_locationid")
    near = s.join(F.broadcast(start), "start_locationid").join(F.broadcast(end), "end_locationid")
    own = (F.col("from_zone") == F.col("start_locationid")) & (F.col("to_zone") == F.col("end_locationid"))
    g = near.groupBy("from_zone", "to_zone").agg(
        F.sum("diff_tenths").alias("t"), F.sum("diff_rows").alias("d"), F.sum("fact_rows").alias("near"),
        F.sum(F.when(own, F.col("fact_rows")).otherwise(0)).alias("own"))
    return g.select(F.col("from_zone").cast("int").alias("start_locationid"),
                    F.col("to_zone").cast("int").alias("end_locationid"),
                    pairs.mean_diff(F.col("t"), F.col("d")).alias("avg_duration_diff"),
                    F.col("near").cast("long").alias("neighbourhood_rows"), F.col("own").cast("long").alias("own_rows"))


def zone_gap_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Origin zones ranked (dense) by how much slower bikes are than taxis from there."""
    i = load(spark, folder)
    s = pairs.pair_stats(i.bike, i.taxi, i.weather)
    z = (s.groupBy(F.col("start_locationid").cast("int").alias("start_locationid"))
         .agg(F.sum("diff_tenths").alias("t"), F.sum("diff_rows").alias("d"),
              F.sum("fact_rows").alias("fact_rows"))
         .select("start_locationid", pairs.mean_diff(F.col("t"), F.col("d")).alias("avg_duration_diff"),
                 F.col("fact_rows").cast("long").alias("fact_rows"))
         .filter(F.col("avg_duration_diff").isNotNull()))
    # One row per origin zone: the ranking window spans the zone list, not the trips.
    w = Window.orderBy(F.desc("avg_duration_diff"))
    return z.withColumn("gap_rank", F.dense_rank().over(w).cast("int"))


def faster_mode_share(spark: SparkSession, folder: str) -> DataFrame:
    """How many routes have bikes slower, faster or equal to taxis on average."""
    r = route_avg_duration_diff(spark, folder)
    a = F.col("avg_duration_diff")
    outcome = (F.when(a.isNull(), F.lit("unknown")).when(a > 1e-9, F.lit("bike_slower"))
               .when(a < -1e-9, F.lit("bike_faster")).otherwise(F.lit("equal")))
    counts = r.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("routes"))
    # At most four rows: the total is a window over them.
    total = F.sum("routes").over(Window.partitionBy())
    return counts.select("outcome", "routes", (F.col("routes") / total).alias("share"))


def borough_gap_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Mean bike-minus-taxi difference between districts, with subtotals per origin
    district and a grand total."""
    i = load(spark, folder)
    s = pairs.pair_stats(i.bike, i.taxi, i.weather)
    zb = i.zone_boroughs
    sb = zb.select(F.col("LocationID").alias("start_locationid"), F.col("borough").alias("start_borough"))
    eb = zb.select(F.col("LocationID").alias("end_locationid"), F.col("borough").alias("end_borough"))
    # The zone map is fixed in size (one row per zone), so both lookups are broadcast.
    j = (s.join(F.broadcast(sb), "start_locationid", "left")
         .join(F.broadcast(eb), "end_locationid", "left"))
    r = (j.rollup("start_borough", "end_borough")
         .agg(F.sum("diff_tenths").alias("t"), F.sum("diff_rows").alias("d"),
              F.sum("fact_rows").alias("fact_rows"), F.grouping_id().alias("g")))
    level = F.when(F.col("g") == 0, "pair").when(F.col("g") == 1, "start").otherwise("all")
    return r.select(level.alias("level"), "start_borough", "end_borough",
                    pairs.mean_diff(F.col("t"), F.col("d")).alias("avg_duration_diff"),
                    F.col("fact_rows").cast("long").alias("fact_rows"))


def rolling_7day_route_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-day trailing mean of the bike-minus-taxi difference per route and date."""
    i = load(spark, folder)
    bikes = pairs.bike_side(i.bike, i.weather)
    s = pairs.combine(pairs.bike_group_stats(bikes, ["time_id"]), pairs.taxi_route_stats(i.taxi))
    day = F.unix_date("time_id")
    w = Window.partitionBy(*ROUTE).orderBy(day).rangeBetween(-6, 0)
    return s.select(
        *_route_cols(), "time_id",
        pairs.mean_diff(F.sum("diff_tenths").over(w), F.sum("diff_rows").over(w)).alias("avg_7day"),
        F.sum("fact_rows").over(w).cast("long").alias("rows_7day"))


def _duration_values(spark: SparkSession, folder: str) -> DataFrame:
    """(start, end, mode, duration): distinct landed bike rows with both zones, and all
    landed taxi rows."""
    i = load(spark, folder)
    bikes = (i.bike.filter(F.col("start_region").isNotNull() & F.col("end_region").isNotNull())
             .distinct()
             .select(F.col("start_region").cast("long").alias("start_locationid"),
                     F.col("end_region").cast("long").alias("end_locationid"),
                     F.lit("bike").alias("mode"), "duration"))
    taxis = i.taxi.select(F.col("PULocationID").cast("long").alias("start_locationid"),
                          F.col("DOLocationID").cast("long").alias("end_locationid"),
                          F.lit("taxi").alias("mode"), "duration")
    return bikes.unionByName(taxis)


def exact_medians(values: DataFrame, keys: list[str], value: str, keep_empty: bool = False) -> DataFrame:
    """Exact median of ``value`` per ``keys`` without gathering any group in one place.

    Values are first counted per (keys, value), a map-side-combined aggregation whose
    output per group is bounded by the number of distinct values; a running count over
    those distinct values then locates the middle one(s). Groups without any value are left
    out, or have a NULL median with ``keep_empty``."""
    given = values if keep_empty else values.filter(F.col(value).isNotNull())
    hist = given.groupBy(*keys, value).agg(F.count(value).alias("c"))
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.withColumn("cum", F.sum("c").over(w)).withColumn(
        "n", F.sum("c").over(Window.partitionBy(*keys)))
    k1 = F.floor((F.col("n") + 1) / 2)
    k2 = F.floor(F.col("n") / 2) + 1
    return cum.groupBy(*keys).agg(
        ((F.min(F.when(F.col("cum") >= k1, F.col(value)))
          + F.min(F.when(F.col("cum") >= k2, F.col(value)))) / 2).alias("median"))


def route_median_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median bike and taxi duration per route and their difference."""
    med = exact_medians(_duration_values(spark, folder), [*ROUTE, "mode"], "duration", keep_empty=True)
    both = med.groupBy(*ROUTE).agg(*[F.max(F.when(F.col("mode") == mode, F.col("median"))).alias(f"{mode}_median")
                                     for mode in ("bike", "taxi")])
    return both.select(*_route_cols(), "bike_median", "taxi_median",
                       (F.col("bike_median") - F.col("taxi_median")).alias("median_gap"))


def route_duration_quantiles_approx(spark: SparkSession, folder: str,
                                    accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of durations per route and mode, from
    bounded-size quantile sketches (relative rank error 1/accuracy)."""
    values = _duration_values(spark, folder).filter(F.col("duration").isNotNull())
    q = values.groupBy(*ROUTE, "mode").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("duration", [0.5, 0.9], accuracy).alias("q"))
    return q.select(*_route_cols(), "mode", "n", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"))
