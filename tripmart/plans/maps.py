"""Zone geometry and map layers: projection, zone lookup, outlines, points, adjacency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions import geo
from tripmart.operators import spatial
from tripmart.operators.rows import spread
from tripmart.plans.inputs import load


def reproject_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Every zone record with its rings converted to longitude/latitude degrees."""
    i = load(spark, folder)
    return geo.reproject(i.raw_zones.select("OBJECTID", "LocationID", "rings", "crs")).select(
        "OBJECTID", "LocationID", "rings")


def zone_outlines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per ring vertex in degrees, the base layer of the trip map."""
    z = reproject_zones(spark, folder)
    rings = z.select("OBJECTID", "LocationID", F.posexplode("rings").alias("ring", "r"))
    return rings.select("OBJECTID", "LocationID", F.col("ring").cast("int"),
                        F.posexplode("r").alias("seq", "v")).select(
        "OBJECTID", "LocationID", "ring", F.col("seq").cast("int"),
        F.col("v.x").alias("lng"), F.col("v.y").alias("lat"))


def spatial_join_all_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Every (bike row, endpoint, zone record) whose polygon holds the endpoint."""
    i = load(spark, folder)
    return spatial.spatial_join_all_matches(spread(i.raw_bike), i.index)


def zoned_raw_bike(spark: SparkSession, folder: str) -> DataFrame:
    i = load(spark, folder)
    return spatial.assign_trip_zones(spread(i.raw_bike), i.index)


def assign_trip_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Start and end zone of every raw bike row (smallest id; NULL outside all)."""
    return zoned_raw_bike(spark, folder).select("ride_id", "start_region", "end_region")


def _finite(c) -> F.Column:
    return c.isNotNull() & ~F.isnan(c)


def station_points(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per distinct start point and end point (the point layers of the map)."""
    i = load(spark, folder)
    b = i.raw_bike
    pts = b.select(F.explode(F.array(
        F.struct(F.lit("start").alias("role"), F.col("start_lng").alias("lng"), F.col("start_lat").alias("lat")),
        F.struct(F.lit("end").alias("role"), F.col("end_lng").alias("lng"), F.col("end_lat").alias("lat")),
    )).alias("p")).select("p.*")
    pts = pts.filter(_finite(F.col("lng")) & _finite(F.col("lat")))
    return pts.groupBy("role", "lng", "lat").agg(F.count(F.lit(1)).alias("trips"))


def station_zone_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Endpoints per (station id, zone): stations straddling zones or outside all."""
    z = zoned_raw_bike(spark, folder)
    ends = z.select(F.explode(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.col("start_region").alias("region")),
        F.struct(F.col("end_station_id").alias("station_id"), F.col("end_region").alias("region")),
    )).alias("e")).select("e.*").filter(F.col("station_id").isNotNull())
    return ends.groupBy("station_id", "region").agg(F.count(F.lit(1)).alias("endpoints"))


# Zones sharing a boundary ---------------------------------------------------------------

# Grid cell side for pairing edges, in the map's units (feet), and the distance under
# which two edges count as lying on one line.
ADJACENCY_CELL = 2000.0
COLLINEAR_TOL = 0.01
MIN_SHARED = 1.0


def zone_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of zones whose boundaries share a stretch longer than one map unit.

    Edges of all records (holes included) are keyed by the grid cells their bounding
    boxes cover and paired by an equi-join on the cell; collinear edge pairs of
    different zones add the length of their overlap, each edge pair counted once."""
    i = load(spark, folder)
    z = i.raw_zones.select("LocationID", F.posexplode(geo.ring_edges(F.col("rings"))).alias("k", "e"),
                           "OBJECTID")
    edges = z.select("LocationID", F.concat_ws(":", "OBJECTID", "k").alias("eid"), "e")
    size = F.lit(ADJACENCY_CELL)
    e = F.col("e")
    cells = edges.select(
        "*",
        F.explode(F.sequence(F.floor(F.least(e.x1, e.x2) / size), F.floor(F.greatest(e.x1, e.x2) / size))).alias("cx"))
    cells = cells.select(
        "*",
        F.explode(F.sequence(F.floor(F.least(e.y1, e.y2) / size), F.floor(F.greatest(e.y1, e.y2) / size))).alias("cy"))
    a = cells.select(F.col("LocationID").alias("zone_a"), F.col("eid").alias("ea"), F.col("e").alias("a"), "cx", "cy")
    b = cells.select(F.col("LocationID").alias("zone_b"), F.col("eid").alias("eb"), F.col("e").alias("b"), "cx", "cy")
    j = a.join(b, ["cx", "cy"]).filter(F.col("zone_a") < F.col("zone_b")).drop("cx", "cy").distinct()
    A, B = F.col("a"), F.col("b")
    dx = A.x2 - A.x1
    dy = A.y2 - A.y1
    length = F.sqrt(dx * dx + dy * dy)
    # Signed distance of b's endpoints from a's line, and their positions along a.
    d1 = ((B.x1 - A.x1) * dy - (B.y1 - A.y1) * dx) / length
    d2 = ((B.x2 - A.x1) * dy - (B.y2 - A.y1) * dx) / length
    t1 = ((B.x1 - A.x1) * dx + (B.y1 - A.y1) * dy) / length
    t2 = ((B.x2 - A.x1) * dx + (B.y2 - A.y1) * dy) / length
    overlap = F.least(F.greatest(t1, t2), length) - F.greatest(F.least(t1, t2), F.lit(0.0))
    shared = (j.filter(length > 0)
              .filter((F.abs(d1) <= COLLINEAR_TOL) & (F.abs(d2) <= COLLINEAR_TOL))
              .select("zone_a", "zone_b", F.greatest(overlap, F.lit(0.0)).alias("len")))
    return (shared.groupBy("zone_a", "zone_b").agg(F.sum("len").alias("shared_length"))
            .filter(F.col("shared_length") > MIN_SHARED)
            .select(F.col("zone_a").cast("int"), F.col("zone_b").cast("int"), "shared_length"))
