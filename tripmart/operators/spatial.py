"""Distributed point-in-polygon join of trip endpoints to zone shapes.

Spark has no spatial predicate, and a bare theta join of points against polygons is a
nested loop. Instead the zone map is turned into a grid index keyed by a single long
cell id, and points find their candidates with an equi-join on that id:

* every shape record is converted to degrees and expanded to the grid cells its
  bounding box covers;
* a cell that no edge of the record touches lies wholly inside or wholly outside it,
  decided once by testing the cell centre; outside pairs are dropped and inside pairs
  need no per-point test;
* a cell that edges do touch keeps only the record's edges that overlap the cell's
  latitude band, which is all the even-odd ray test and the on-edge test need;
* candidates are collected to one row per cell, so the join neither multiplies nor
  reorders trips.

The index is derived from the zone map only, so its size does not grow with the trips.
It is broadcast only after its size has been measured (``GridIndex.broadcastable``);
beyond the limit the same join runs as a shuffle join keyed by cell.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions import geo
from tripmart.session import checkpoint_root

# Grid cell side in degrees (about 440 m north-south at the city's latitude).
DEFAULT_CELL_DEG = 1.0 / 256.0

# Largest index, in estimated bytes, that is shipped to every executor.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

# Most distinct trip endpoints that are shipped to every executor (about 60 MB).
MOST_BROADCAST_POINTS = 1_000_000

_OFFSET = 1 << 20


def zones_in_degrees(zones: DataFrame) -> DataFrame:
    """(OBJECTID, LocationID, zone, borough, rings) with vertices in degrees."""
    return geo.reproject(zones.select("OBJECTID", "LocationID", "zone", "borough", "rings", "crs")).drop("crs")


def cell_key(ix: Column, iy: Column) -> Column:
    return (ix + F.lit(_OFFSET)).cast("long") * F.lit(2 * _OFFSET) + (iy + F.lit(_OFFSET)).cast("long")


def point_cell(lng: Column, lat: Column, cell_deg: float = DEFAULT_CELL_DEG) -> Column:
    """Cell id of a point; NULL for NULL, NaN, infinite or out-of-range coordinates."""
    valid = (lng.isNotNull() & lat.isNotNull() & ~F.isnan(lng) & ~F.isnan(lat)
             & (F.abs(lng) <= 180) & (F.abs(lat) <= 90))
    ix = F.floor(lng / F.lit(cell_deg))
    iy = F.floor(lat / F.lit(cell_deg))
    return F.when(valid, cell_key(ix, iy))


@dataclass
class GridIndex:
    """One row per grid cell: ``cell`` and ``cands``, an array of
    struct(OBJECTID, LocationID, full, edges)."""

    cells: DataFrame
    cell_deg: float
    estimated_bytes: int

    @property
    def broadcastable(self) -> bool:
        return self.estimated_bytes <= BROADCAST_LIMIT_BYTES

    def join_side(self) -> DataFrame:
        return F.broadcast(self.cells) if self.broadcastable else self.cells


def build_grid_index(zones: DataFrame, cell_deg: float = DEFAULT_CELL_DEG) -> GridIndex:
    """Grid index over raw zone records (projected rings plus crs)."""
    checkpoint_root(zones.sparkSession)
    # The zone map is small and fixed; materialising its edges once keeps the optimizer
    # from inlining the projection arithmetic into every later reference.
    deg = zones_in_degrees(zones).select(
        "OBJECTID", "LocationID", geo.ring_edges(F.col("rings")).alias("edges"))
    deg = deg.filter(F.size("edges") > 0).checkpoint(eager=True)
    xs = F.flatten(F.transform("edges", lambda e: F.array(e["x1"], e["x2"])))
    ys = F.flatten(F.transform("edges", lambda e: F.array(e["y1"], e["y2"])))
    size = F.lit(cell_deg)
    boxed = deg.select(
        "OBJECTID", "LocationID", "edges",
        F.floor(F.array_min(xs) / size).alias("ix0"), F.floor(F.array_max(xs) / size).alias("ix1"),
        F.floor(F.array_min(ys) / size).alias("iy0"), F.floor(F.array_max(ys) / size).alias("iy1"))
    cells = (boxed
             .withColumn("ix", F.explode(F.sequence("ix0", "ix1")))
             .withColumn("iy", F.explode(F.sequence("iy0", "iy1"))))
    x0 = F.col("ix") * size
    y0 = F.col("iy") * size
    x1 = x0 + size
    y1 = y0 + size
    band = F.filter("edges", lambda e: geo.edge_in_band(e, y0, y1))
    cells = cells.select("OBJECTID", "LocationID", "ix", "iy", band.alias("band"))
    touched = F.exists("band", lambda e: geo.edge_overlaps_box(e, x0, y0, x1, y1))
    centre_inside = geo.inside_edges(x0 + size / 2, y0 + size / 2, F.col("band"))
    cells = (cells
             .withColumn("touched", touched)
             .filter(F.col("touched") | centre_inside)
             .select(cell_key(F.col("ix"), F.col("iy")).alias("cell"),
                     F.struct(
                         F.col("OBJECTID"), F.col("LocationID"),
                         (~F.col("touched")).alias("full"),
                         F.when(F.col("touched"), F.col("band"))
                         .otherwise(F.array().cast("array<struct<x1:double,y1:double,x2:double,y2:double>>"))
                         .alias("edges")).alias("cand")))
    index = cells.groupBy("cell").agg(F.collect_list("cand").alias("cands"))
    index = index.cache()
    stats = index.select(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.aggregate("cands", F.lit(0), lambda acc, c: acc + F.size(c["edges"]) + 1)),
                   F.lit(0)).alias("items")).first()
    estimated = int(stats["rows"]) * 48 + int(stats["items"]) * 48
    return GridIndex(index, cell_deg, estimated)


def _matching(cands: Column, lng: Column, lat: Column) -> Column:
    return F.filter(cands, lambda c: c["full"] | geo.inside_edges(lng, lat, c["edges"]))


def with_zone_matches(df: DataFrame, index: GridIndex, lng: str, lat: str, out: str) -> DataFrame:
    """Adds ``out``: array of struct(OBJECTID, LocationID) of every record containing the
    point (boundary included); empty when none. Row count and order are unchanged."""
    cell_col = f"__cell_{out}"
    cands_col = f"__cands_{out}"
    keyed = df.withColumn(cell_col, point_cell(F.col(lng), F.col(lat), index.cell_deg))
    side = index.join_side().select(F.col("cell").alias(cell_col), F.col("cands").alias(cands_col))
    joined = keyed.join(side, on=cell_col, how="left")
    matches = F.transform(
        _matching(F.coalesce(F.col(cands_col), F.array()), F.col(lng), F.col(lat)),
        lambda c: F.struct(c["OBJECTID"].alias("OBJECTID"), c["LocationID"].alias("LocationID")))
    return joined.withColumn(out, matches).drop(cell_col, cands_col)


def with_zone_id(df: DataFrame, index: GridIndex, lng: str, lat: str, out: str) -> DataFrame:
    """Adds ``out``: the smallest LocationID whose record contains the point, else NULL."""
    tmp = f"__m_{out}"
    with_m = with_zone_matches(df, index, lng, lat, tmp)
    return with_m.withColumn(
        out, F.array_min(F.transform(F.col(tmp), lambda m: m["LocationID"])).cast("int")).drop(tmp)


def endpoint_matches(bike: DataFrame, index: GridIndex) -> DataFrame:
    """The records ``m`` that contain each distinct trip endpoint (``lng``, ``lat``), without points
    outside all of them. Marked for broadcast if the points are counted to be few."""
    ends = F.array(*[F.struct(F.col(f"{end}_lng").alias("lng"), F.col(f"{end}_lat").alias("lat")) for end in ("start", "end")])
    points = bike.select(F.explode(ends).alias("p")).select("p.*").where("lng is not null and lat is not null").distinct()
    # A fixed number of partitions, or the few bytes of all points would go to one task.
    points = points.repartition(max(bike.sparkSession.sparkContext.defaultParallelism, 1))
    checkpoint_root(bike.sparkSession)
    # Filtered after the checkpoint, or Spark would test each point for the filter and again for the result.
    found = with_zone_matches(points, index, "lng", "lat", "m").checkpoint().where("size(m) > 0")
    return F.broadcast(found) if found.count() <= MOST_BROADCAST_POINTS else found


def assign_trip_zones(bike: DataFrame, index: GridIndex) -> DataFrame:
    """Start and end region of every bike row.

    Most trips begin and end at stations, so each distinct point is looked up once and its zone
    joined back. Rows of a stream are looked up one by one."""
    if bike.isStreaming:
        out = with_zone_id(bike, index, "start_lng", "start_lat", "start_region")
        return with_zone_id(out, index, "end_lng", "end_lat", "end_region")
    found = endpoint_matches(bike, index)
    region = F.array_min(F.transform("m", lambda m: m["LocationID"])).cast("int")
    for end in ("start", "end"):
        side = found.select(F.col("lng").alias(f"{end}_lng"), F.col("lat").alias(f"{end}_lat"), region.alias(f"{end}_region"))
        bike = bike.join(side, [f"{end}_lng", f"{end}_lat"], "left")
    return bike


def spatial_join_all_matches(bike: DataFrame, index: GridIndex) -> DataFrame:
    """One row per (bike row, endpoint, matching shape record). Each distinct point is looked up once."""
    ends = F.array(*[F.struct(F.lit(end).alias("endpoint"), F.col(f"{end}_lng").alias("lng"), F.col(f"{end}_lat").alias("lat"))
                     for end in ("start", "end")])
    points = bike.select("ride_id", F.explode(ends).alias("p")).select("ride_id", "p.*")
    return points.join(endpoint_matches(bike, index), ["lng", "lat"]).select("ride_id", "endpoint", F.inline("m"))
