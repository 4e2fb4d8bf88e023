"""Planar geometry and map projection as Catalyst expressions.

Zone shapes arrive as ``array<array<struct<x,y>>>`` rings in a projected coordinate
system named by a PROJ string. Everything here works on those nested arrays with
higher-order functions (``transform``, ``aggregate``, ``exists``), so the work stays in
the JVM and runs on executors.

Projection: the inverse Lambert conformal conic with two standard parallels on an
ellipsoid (Snyder, *Map Projections: A Working Manual*, 1987, eqs. 15-1 to 15-11,
7-9 and 7-13); the iteration for latitude runs inside ``aggregate`` over a fixed
number of steps, far past double-precision convergence. Point in polygon: the
even-odd crossing rule plus an explicit on-boundary test (Hormann and Agathos,
*The point in polygon problem for arbitrary polygons*, 2001).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reference ellipsoids accepted in +ellps=: semi-major axis in metres, inverse flattening.
ELLIPSOIDS = {
    "GRS80": (6378137.0, 298.257222101),
    "WGS84": (6378137.0, 298.257223563),
    "clrk66": (6378206.4, 294.9786982),
}

# Linear units accepted in +units=, as metres per unit (US survey foot = 1200/3937 m).
UNITS = {
    "m": 1.0,
    "us-ft": 1200.0 / 3937.0,
    "ft": 0.3048,
    "km": 1000.0,
}

LATITUDE_ITERATIONS = 12

# Squared distance (degrees squared) under which a point counts as lying on an edge.
ON_EDGE_EPS2 = 1e-18


def _proj_value(crs: Column, key: str) -> Column:
    """The text after '+key=' in a PROJ string, NULL when absent."""
    raw = F.regexp_extract(crs, rf"\+{key}=([^\s]+)", 1)
    return F.when(raw == "", None).otherwise(raw)


def _proj_number(crs: Column, key: str) -> Column:
    return _proj_value(crs, key).try_cast("double")


def crs_kind(crs: Column) -> Column:
    """'lcc', 'longlat' or NULL (unsupported) for a PROJ string."""
    proj = _proj_value(crs, "proj")
    return (F.when(proj == "lcc", F.lit("lcc"))
            .when(proj.isin("longlat", "latlong", "lonlat", "latlon"), F.lit("longlat")))


def _ellipsoid(crs: Column) -> tuple[Column, Column]:
    """(a, e^2) from +a/+rf/+es/+b or +ellps."""
    ellps = _proj_value(crs, "ellps")
    a_named = F.lit(None).cast("double")
    rf_named = F.lit(None).cast("double")
    for name, (a, rf) in ELLIPSOIDS.items():
        a_named = F.when(ellps == name, F.lit(a)).otherwise(a_named)
        rf_named = F.when(ellps == name, F.lit(rf)).otherwise(rf_named)
    a = F.coalesce(_proj_number(crs, "a"), a_named)
    rf = F.coalesce(_proj_number(crs, "rf"), rf_named)
    b = _proj_number(crs, "b")
    f_from_rf = F.lit(1.0) / rf
    es = F.coalesce(
        _proj_number(crs, "es"),
        F.when(b.isNotNull(), (a * a - b * b) / (a * a)),
        f_from_rf * (F.lit(2.0) - f_from_rf),
    )
    return a, es


def _unit_to_metre(crs: Column) -> Column:
    to_meter = _proj_number(crs, "to_meter")
    units = _proj_value(crs, "units")
    named = F.lit(None).cast("double")
    for name, factor in UNITS.items():
        named = F.when(units == name, F.lit(factor)).otherwise(named)
    return F.coalesce(to_meter, F.when(units.isNull(), F.lit(1.0)).otherwise(named))


def _m(phi: Column, e: Column) -> Column:
    s = F.sin(phi)
    return F.cos(phi) / F.sqrt(F.lit(1.0) - e * e * s * s)


def _t(phi: Column, e: Column) -> Column:
    s = F.sin(phi)
    return F.tan(F.lit(math.pi / 4) - phi / 2) / F.pow(
        (F.lit(1.0) - e * s) / (F.lit(1.0) + e * s), e / 2)


def projection_params(crs: Column) -> Column:
    """Struct of the constants of the inverse projection named by ``crs``.

    Fails the query (``raise_error``) for any projection other than Lambert conformal
    conic or plain longitude/latitude, or when a needed parameter is missing.
    """
    kind = crs_kind(crs)
    a, es = _ellipsoid(crs)
    rad = F.lit(math.pi / 180.0)
    phi1 = _proj_number(crs, "lat_1") * rad
    phi2 = F.coalesce(_proj_number(crs, "lat_2"), _proj_number(crs, "lat_1")) * rad
    phi0 = F.coalesce(_proj_number(crs, "lat_0"), F.lit(0.0)) * rad
    lam0 = F.coalesce(_proj_number(crs, "lon_0"), F.lit(0.0)) * rad
    x0 = F.coalesce(_proj_number(crs, "x_0"), F.lit(0.0))
    y0 = F.coalesce(_proj_number(crs, "y_0"), F.lit(0.0))
    unit = _unit_to_metre(crs)
    lcc_ok = a.isNotNull() & es.isNotNull() & phi1.isNotNull() & unit.isNotNull()
    checked = (F.when(kind == "longlat", F.lit("longlat"))
               .when((kind == "lcc") & lcc_ok, F.lit("lcc"))
               .otherwise(F.raise_error(F.concat(F.lit("unsupported projection: "),
                                                 F.coalesce(crs, F.lit("NULL"))))))
    return F.struct(
        checked.alias("kind"), a.alias("a"), F.sqrt(es).alias("e"), phi0.alias("phi0"),
        phi1.alias("phi1"), phi2.alias("phi2"), lam0.alias("lam0"),
        x0.alias("x0"), y0.alias("y0"), unit.alias("unit"))


def _derived_params(b: Column) -> Column:
    """Adds the cone constant n, F and rho0 to the parsed parameters ``b``."""
    e = b["e"]
    m1, m2 = _m(b["phi1"], e), _m(b["phi2"], e)
    t0, t1, t2 = _t(b["phi0"], e), _t(b["phi1"], e), _t(b["phi2"], e)
    n = F.when(F.abs(b["phi1"] - b["phi2"]) < F.lit(1e-12), F.sin(b["phi1"])).otherwise(
        (F.log(m1) - F.log(m2)) / (F.log(t1) - F.log(t2)))
    return F.struct(b["kind"].alias("kind"), b["a"].alias("a"), e.alias("e"), n.alias("n"),
                    m1.alias("m1"), t0.alias("t0"), t1.alias("t1"), b["lam0"].alias("lam0"),
                    b["x0"].alias("x0"), b["y0"].alias("y0"), b["unit"].alias("unit"))


def _final_params(d: Column) -> Column:
    big_f = d["m1"] / (d["n"] * F.pow(d["t1"], d["n"]))
    return F.struct(d["kind"].alias("kind"), d["a"].alias("a"), d["e"].alias("e"),
                    d["n"].alias("n"), big_f.alias("F"),
                    (d["a"] * big_f * F.pow(d["t0"], d["n"])).alias("rho0"),
                    d["lam0"].alias("lam0"), d["x0"].alias("x0"), d["y0"].alias("y0"),
                    d["unit"].alias("unit"))


def with_projection(df: DataFrame, crs: str, out: str) -> DataFrame:
    """Adds ``out``: the inverse-projection constants of each row's ``crs``, computed in
    stages so that no expression is repeated."""
    tmp = f"{out}__base"
    return (df.withColumn(tmp, projection_params(F.col(crs)))
              .withColumn(tmp, _derived_params(F.col(tmp)))
              .withColumn(out, _final_params(F.col(tmp)))
              .drop(tmp))


def inverse_rings(rings: Column, p: Column) -> Column:
    """Every vertex of every ring to degrees with the constants ``p``; order kept."""
    def per_ring(ring: Column) -> Column:
        s = F.transform(ring, lambda v: _stage_vertex(v, p, 1))
        s = F.transform(s, lambda v: _stage_vertex(v, p, 2))
        s = F.transform(s, lambda v: _stage_vertex(v, p, 3))
        return F.transform(s, lambda v: _stage_vertex(v, p, 4))
    return F.transform(rings, per_ring)


def _stage_vertex(v: Column, p: Column, stage: int) -> Column:
    half_pi = F.lit(math.pi / 2)
    n = p["n"]
    sign = F.signum(n)
    if stage == 1:
        xm = v["x"] * p["unit"] - p["x0"]
        ym = v["y"] * p["unit"] - p["y0"]
        return F.struct(v["x"].alias("x"), v["y"].alias("y"), xm.alias("xm"),
                        (p["rho0"] - ym).alias("dy"))
    if stage == 2:
        rho = sign * F.sqrt(v["xm"] * v["xm"] + v["dy"] * v["dy"])
        theta = F.atan2(sign * v["xm"], sign * v["dy"])
        t = F.pow(rho / (p["a"] * p["F"]), F.lit(1.0) / n)
        return F.struct(v["x"].alias("x"), v["y"].alias("y"), rho.alias("rho"),
                        theta.alias("theta"), t.alias("t"))
    if stage == 3:
        e = p["e"]

        def step(phi: Column, _: Column) -> Column:
            es = e * F.sin(phi)
            return half_pi - F.atan(v["t"] * F.pow((F.lit(1.0) - es) / (F.lit(1.0) + es), e / 2)) * 2

        phi = F.aggregate(F.sequence(F.lit(1), F.lit(LATITUDE_ITERATIONS)),
                          half_pi - F.atan(v["t"]) * 2, step)
        return F.struct(v["x"].alias("x"), v["y"].alias("y"), v["rho"].alias("rho"),
                        v["theta"].alias("theta"), phi.alias("phi"))
    phi = F.when(v["rho"] == 0, sign * half_pi).otherwise(v["phi"])
    deg = F.lit(180.0 / math.pi)
    lcc = F.struct(((v["theta"] / n + p["lam0"]) * deg).alias("x"), (phi * deg).alias("y"))
    plain = F.struct(v["x"].alias("x"), v["y"].alias("y"))
    return F.when(p["kind"] == "longlat", plain).otherwise(lcc)


def projection_table(df: DataFrame, crs: str = "crs", out: str = "__proj") -> DataFrame:
    """One row per distinct ``crs`` with its inverse-projection constants.

    The table is as small as the number of distinct projections and is checkpointed,
    which both fixes the constants and stops the optimizer from inlining their
    derivation into every vertex expression."""
    table = with_projection(df.select(crs).distinct(), crs, out)
    return table.checkpoint(eager=True)


def reproject(df: DataFrame, rings: str = "rings", crs: str = "crs", out: str = "rings") -> DataFrame:
    """Replaces (or adds) ``out`` with ``rings`` converted to degrees by each row's ``crs``.

    The projection constants come from ``projection_table`` (one row per distinct crs),
    broadcast to the rows; a missing crs matches nothing and fails like an unknown one."""
    p = "__proj"
    params = projection_table(df, crs, p)
    joined = df.join(F.broadcast(params), on=df[crs].eqNullSafe(params[crs]), how="left").drop(params[crs])
    return joined.withColumn(out, inverse_rings(F.col(rings), F.col(p))).drop(p)


def ring_edges(rings: Column) -> Column:
    """All edges of all rings as struct(x1, y1, x2, y2); each ring is closed implicitly."""
    def edges_of(ring: Column) -> Column:
        size = F.size(ring)
        return F.when(size < 2, F.array()).otherwise(F.transform(
            F.sequence(F.lit(0), size - 1),
            lambda i: F.struct(
                ring[i]["x"].alias("x1"), ring[i]["y"].alias("y1"),
                ring[(i + 1) % size]["x"].alias("x2"), ring[(i + 1) % size]["y"].alias("y2"))))
    return F.flatten(F.transform(rings, edges_of))


def on_edge(px: Column, py: Column, e: Column, eps2: float = ON_EDGE_EPS2) -> Column:
    """Whether (px, py) lies within sqrt(eps2) of segment e."""
    dx = e["x2"] - e["x1"]
    dy = e["y2"] - e["y1"]
    len2 = dx * dx + dy * dy
    t = F.when(len2 == 0, F.lit(0.0)).otherwise(
        ((px - e["x1"]) * dx + (py - e["y1"]) * dy) / len2)
    t = F.least(F.greatest(t, F.lit(0.0)), F.lit(1.0))
    qx = e["x1"] + t * dx - px
    qy = e["y1"] + t * dy - py
    return (qx * qx + qy * qy) <= F.lit(eps2)


def crosses_ray(px: Column, py: Column, e: Column) -> Column:
    """Whether the ray from (px, py) towards +x crosses edge e (half-open in y)."""
    straddles = (e["y1"] > py) != (e["y2"] > py)
    x_at = (e["x2"] - e["x1"]) * (py - e["y1"]) / (e["y2"] - e["y1"]) + e["x1"]
    return straddles & (px < x_at)


def inside_edges(px: Column, py: Column, edges: Column) -> Column:
    """Even-odd rule over an edge array: true when inside or on an edge."""
    odd = F.aggregate(edges, F.lit(False), lambda acc, e: acc != crosses_ray(px, py, e))
    return F.exists(edges, lambda e: on_edge(px, py, e)) | odd


def edge_overlaps_box(e: Column, x0: Column, y0: Column, x1: Column, y1: Column) -> Column:
    """Whether the bounding box of edge e meets the closed box [x0,x1] x [y0,y1]."""
    return ((F.greatest(e["x1"], e["x2"]) >= x0) & (F.least(e["x1"], e["x2"]) <= x1)
            & (F.greatest(e["y1"], e["y2"]) >= y0) & (F.least(e["y1"], e["y2"]) <= y1))


def edge_in_band(e: Column, y0: Column, y1: Column) -> Column:
    return (F.greatest(e["y1"], e["y2"]) >= y0) & (F.least(e["y1"], e["y2"]) <= y1)


def signed_ring_area(ring: Column) -> Column:
    """Shoelace signed area of one ring (positive when counter-clockwise)."""
    size = F.size(ring)
    twice = F.aggregate(
        F.sequence(F.lit(0), F.greatest(size - 1, F.lit(0))),
        F.lit(0.0),
        lambda acc, i: acc + F.when(
            size < 2, F.lit(0.0)).otherwise(
            ring[i]["x"] * ring[(i + 1) % size]["y"] - ring[(i + 1) % size]["x"] * ring[i]["y"]))
    return twice / 2


def rings_area(rings: Column) -> Column:
    """Absolute value of the summed signed ring areas, so holes subtract."""
    return F.abs(F.aggregate(rings, F.lit(0.0), lambda acc, r: acc + signed_ring_area(r)))


def rings_perimeter(rings: Column) -> Column:
    """Total length of all stored ring edges (consecutive vertices only)."""
    def ring_length(ring: Column) -> Column:
        size = F.size(ring)
        return F.when(size < 2, F.lit(0.0)).otherwise(F.aggregate(
            F.sequence(F.lit(0), size - 2), F.lit(0.0),
            lambda acc, i: acc + F.hypot(ring[i + 1]["x"] - ring[i]["x"],
                                         ring[i + 1]["y"] - ring[i]["y"])))
    return F.aggregate(rings, F.lit(0.0), lambda acc, r: acc + ring_length(r))
