"""Readers for the exported file formats: CSV with a header, CSV members inside ZIP
archives, and polygon shapefiles inside ZIP archives.

ZIP archives cannot be split, so each archive is one task: Spark lists and reads the
archives as binary files (``binaryFile``) and decodes them on the executors with
``mapInArrow``, yielding Arrow batches as members decode. Parallelism comes from the
number of archives; a ``binaryFile`` row holds one whole archive, so archives must stay
under 2 GB.
"""

from __future__ import annotations

import csv
import fnmatch
import io
import math
import re
import struct
import zipfile
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.csv as pacsv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart import schemas
from tripmart.functions.time import nan_to_null

BOM = "\ufeff"

# CSV files of a folder in any case, compressed ones too, but no hidden files.
CSV_NAME = re.compile(r"^[^._].*\.csv(\.(gz|bz2|zst))?$", re.IGNORECASE)


# CSV -------------------------------------------------------------------------------

def csv_headers(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Files under ``path`` (a file, folder or glob) grouped by their header line, byte-order
    mark removed. Reads only the first line of each file, through the cluster's file system
    client on the driver."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(conf)
    found = fs.globStatus(root) or []
    files: list[str] = []
    for status in found:
        if status.isDirectory():
            files += [str(s.getPath().toString()) for s in fs.listStatus(status.getPath())
                      if s.isFile() and CSV_NAME.search(s.getPath().getName())]
        else:
            files.append(str(status.getPath().toString()))
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)
    groups: dict[str, list[str]] = {}
    for name in sorted(files):
        file = jvm.org.apache.hadoop.fs.Path(name)
        codec = codecs.getCodec(file)
        stream = fs.open(file) if codec is None else codec.createInputStream(fs.open(file))
        try:
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
            line = reader.readLine()
        finally:
            stream.close()
        if line is None:
            continue
        groups.setdefault(line.replace(BOM, "").strip(), []).append(name)
    return groups


def scan_weather_csv(spark: SparkSession, path: str) -> DataFrame:
    """Daily weather CSV files (one or many, header row, any column order, optional
    byte-order mark) as (DATE text, AWND, PRCP, TAVG doubles); empty fields are NULL, and a
    value that is no number fails the read.

    Spark applies one header to every file of a scan, so files are grouped by their own
    header line and each group is scanned separately; the groups are few."""
    out = None
    for _, group in sorted(csv_headers(spark, path).items()):
        df = spark.read.option("header", "true").option("encoding", "UTF-8").csv(group)
        by_name = {c.replace(BOM, "").strip().upper(): c for c in df.columns}
        missing = [f.name for f in schemas.RAW_WEATHER.fields if f.name.upper() not in by_name]
        if missing:
            raise ValueError(f"weather CSV lacks columns {missing}")
        cols = []
        for f in schemas.RAW_WEATHER.fields:
            c = F.col(f"`{by_name[f.name.upper()]}`")
            cols.append((c if isinstance(f.dataType, T.StringType) else F.nullif(F.trim(c), F.lit("")).cast(f.dataType)).alias(f.name))
        part = df.select(*cols)
        out = part if out is None else out.unionByName(part)
    if out is None:
        return spark.createDataFrame([], schemas.RAW_WEATHER)
    return out


def scan_bike_csv(spark: SparkSession, path: str) -> DataFrame:
    """Bike trip CSV files (header row, any column order, plain or compressed) with all text
    exactly as written; an empty text and a NaN coordinate become NULL, and a coordinate that
    is no number fails the read. Values may hold line breaks, so each file is one task."""
    out = spark.createDataFrame([], schemas.RAW_BIKE)
    for _, group in sorted(csv_headers(spark, path).items()):
        df = spark.read.options(header=True, encoding="UTF-8", escape='"', multiLine=True).csv(group)
        by_name = {c.replace(BOM, "").strip().lower(): c for c in df.columns}
        missing = [n for n in schemas.RAW_BIKE.names if n.lower() not in by_name]
        if missing:
            raise ValueError(f"bike CSV lacks columns {missing}")
        cols = []
        for f in schemas.RAW_BIKE.fields:
            c = F.nullif(F.col(f"`{by_name[f.name.lower()]}`"), F.lit(""))
            number = isinstance(f.dataType, T.DoubleType)
            cols.append((nan_to_null(c.cast("double")) if number else c).alias(f.name))
        out = out.unionByName(df.select(*cols))
    return out


# CSV members of ZIP archives ----------------------------------------------------------------

def _zip_csv_batches(batches: Iterator[pa.RecordBatch], pattern: str,
                     schema: T.StructType) -> Iterator[pa.RecordBatch]:
    """Members are unpacked and parsed piece by piece, so that only the packed archive and one
    piece are in memory."""
    doubles = {f.name for f in schema.fields if isinstance(f.dataType, T.DoubleType)}
    arrow_schema = pa.schema([(n, pa.float64() if n in doubles else pa.string()) for n in schema.names])
    for batch in batches:
        for content in batch.column("content"):
            with zipfile.ZipFile(pa.BufferReader(content.as_buffer())) as archive:
                for member in archive.namelist():
                    base = member.rsplit("/", 1)[-1]
                    if member.endswith("/") or not fnmatch.fnmatch(base, pattern):
                        continue
                    with archive.open(member) as file:
                        header = next(csv.reader(io.TextIOWrapper(file, "utf-8-sig", newline="")), [])
                    by_lower = {c.lower(): c for c in header}
                    sources = {f.name: by_lower[f.name.lower()] for f in arrow_schema if f.name.lower() in by_lower}
                    with archive.open(member) as file, pacsv.open_csv(
                            file,
                            convert_options=pacsv.ConvertOptions(
                                include_columns=list(sources.values()),
                                column_types={c: arrow_schema.field(n).type for n, c in sources.items()},
                                null_values=[""], strings_can_be_null=True, quoted_strings_can_be_null=False),
                            parse_options=pacsv.ParseOptions(newlines_in_values=True)) as pieces:
                        for piece in pieces:
                            yield pa.RecordBatch.from_arrays(
                                [piece.column(sources[f.name]) if f.name in sources else pa.nulls(piece.num_rows, f.type)
                                 for f in arrow_schema], schema=arrow_schema)


def scan_zipped_csv(spark: SparkSession, path: str, schema: T.StructType,
                    member_pattern: str = "*.csv", archive_glob: str = "*.zip") -> DataFrame:
    """Rows of every CSV member matching ``member_pattern`` in the ZIP archives under
    ``path``; columns are found by header name, each member's header is not data,
    unrelated members are skipped and nothing is unpacked to disk."""
    archives = (spark.read.format("binaryFile").option("pathGlobFilter", archive_glob)
                .option("recursiveFileLookup", "true").load(path).select("content"))
    return archives.mapInArrow(lambda it: _zip_csv_batches(it, member_pattern, schema), schema)


def scan_bike_zipped_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Bike trip exports (CSV members of ZIP archives) as raw bike rows."""
    return scan_zipped_csv(spark, path, schemas.RAW_BIKE)


# Polygon shapefiles inside ZIP archives --------------------------------------------------------

SHAPE_POLYGON = 5
SHAPE_NULL = 0


def _read_dbf(data: bytes) -> list[dict]:
    """Records of a dBASE III table (the shapefile's attribute member)."""
    n_records, header_len, record_len = struct.unpack("<IHH", data[4:12])
    fields = []
    pos = 32
    while data[pos] != 0x0D:
        name = data[pos:pos + 11].split(b"\x00", 1)[0].decode("ascii")
        kind = chr(data[pos + 11])
        length = data[pos + 16]
        decimals = data[pos + 17]
        fields.append((name, kind, length, decimals))
        pos += 32
    rows = []
    for i in range(n_records):
        start = header_len + i * record_len
        rec = data[start:start + record_len]
        if rec[:1] == b"*":
            rows.append(None)
            continue
        off = 1
        row = {}
        for name, kind, length, decimals in fields:
            cell = rec[off:off + length]
            off += length
            if kind in "NF":
                t = cell.decode("ascii").strip(" \x00")
                row[name] = None if not t else (float(t) if decimals or "." in t else int(t))
            elif b"\x00" in cell:
                # NUL padding marks where the value ends, so its own spaces are kept.
                text = cell.split(b"\x00", 1)[0].decode("utf-8")
                row[name] = text if text.strip() else None
            else:
                text = cell.decode("utf-8").rstrip(" ")
                row[name] = text or None
        rows.append(row)
    return rows


def _read_shp(data: bytes) -> list[list[list[tuple[float, float]]] | None]:
    """Rings of every polygon record of a .shp member (None for a null shape)."""
    out = []
    pos = 100
    while pos + 8 <= len(data):
        _, words = struct.unpack(">ii", data[pos:pos + 8])
        body = data[pos + 8:pos + 8 + words * 2]
        pos += 8 + words * 2
        kind = struct.unpack("<i", body[:4])[0]
        if kind == SHAPE_NULL:
            out.append([])
            continue
        if kind != SHAPE_POLYGON:
            raise ValueError(f"unsupported shape type {kind}")
        n_parts, n_points = struct.unpack("<ii", body[36:44])
        parts = list(struct.unpack(f"<{n_parts}i", body[44:44 + 4 * n_parts]))
        base = 44 + 4 * n_parts
        coords = struct.unpack(f"<{2 * n_points}d", body[base:base + 16 * n_points])
        points = list(zip(coords[0::2], coords[1::2]))
        bounds = parts + [n_points]
        out.append([points[bounds[k]:bounds[k + 1]] for k in range(n_parts)])
    return out


_WKT_PARAM = re.compile(r'PARAMETER\["([^"]+)",\s*([-0-9.eE+]+)\]')
_WKT_UNIT = re.compile(r'UNIT\["([^"]+)",\s*([-0-9.eE+]+)\]\]?\s*$')
_WKT_SPHEROID = re.compile(r'SPHEROID\["([^"]+)",\s*([-0-9.eE+]+),\s*([-0-9.eE+]+)\]')


def wkt_to_proj(wkt: str) -> str:
    """PROJ text for an ESRI WKT projection (Lambert conformal conic or geographic)."""
    text = wkt.strip()
    sph = _WKT_SPHEROID.search(text)
    ellps = f"+a={sph.group(2)} +rf={sph.group(3)}" if sph else "+ellps=WGS84"
    if text.startswith("GEOGCS"):
        return f"+proj=longlat {ellps} +no_defs"
    if "Lambert_Conformal_Conic" not in text:
        raise ValueError("unsupported projection in .prj member")
    params = {k.lower(): float(v) for k, v in _WKT_PARAM.findall(text)}
    unit = _WKT_UNIT.search(text)
    to_meter = float(unit.group(2)) if unit else 1.0
    x0 = params.get("false_easting", 0.0) * to_meter
    y0 = params.get("false_northing", 0.0) * to_meter
    lat1 = params.get("standard_parallel_1")
    lat2 = params.get("standard_parallel_2", lat1)
    units = "+units=us-ft" if unit and math.isclose(to_meter, 1200 / 3937, rel_tol=1e-12) \
        else f"+to_meter={to_meter!r}"
    return (f"+proj=lcc +lat_0={params.get('latitude_of_origin', 0.0)!r} "
            f"+lon_0={params.get('central_meridian', 0.0)!r} +lat_1={lat1!r} +lat_2={lat2!r} "
            f"+x_0={x0!r} +y_0={y0!r} {ellps} {units} +no_defs")


ZONE_SHAPES = T.StructType([
    T.StructField("OBJECTID", T.LongType()),
    T.StructField("LocationID", T.IntegerType()),
    T.StructField("zone", T.StringType()),
    T.StructField("rings", schemas.RINGS),
    T.StructField("crs", T.StringType()),
])


def _shape_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    arrow_schema = pa.schema([
        ("OBJECTID", pa.int64()), ("LocationID", pa.int32()), ("zone", pa.string()),
        ("rings", pa.list_(pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64())])))),
        ("crs", pa.string())])
    for batch in batches:
        for content in batch.column("content").to_pylist():
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                members = {m.rsplit("/", 1)[-1].lower(): m for m in archive.namelist()}
                stems = sorted({n[:-4] for n in members if n.endswith(".shp")})
                for stem in stems:
                    shp = archive.read(members[f"{stem}.shp"])
                    dbf = archive.read(members[f"{stem}.dbf"])
                    prj = archive.read(members[f"{stem}.prj"]).decode("utf-8") \
                        if f"{stem}.prj" in members else ""
                    crs = wkt_to_proj(prj) if prj.strip() else None
                    shapes = _read_shp(shp)
                    attrs = _read_dbf(dbf)
                    rows = {"OBJECTID": [], "LocationID": [], "zone": [], "rings": [], "crs": []}
                    for geom, rec in zip(shapes, attrs):
                        if rec is None:
                            continue
                        rows["OBJECTID"].append(rec.get("OBJECTID"))
                        rows["LocationID"].append(rec.get("LocationID"))
                        rows["zone"].append(rec.get("zone"))
                        rows["rings"].append([[{"x": x, "y": y} for x, y in ring] for ring in geom])
                        rows["crs"].append(crs)
                    yield pa.RecordBatch.from_pydict(rows, schema=arrow_schema)


def scan_zone_shapes_files(spark: SparkSession, path: str, archive_glob: str = "*.zip") -> DataFrame:
    """Zone polygons from zipped shapefiles: one row per polygon record with its id, name,
    rings (stored order, closing vertices kept) and the projection as PROJ text."""
    archives = (spark.read.format("binaryFile").option("pathGlobFilter", archive_glob)
                .option("recursiveFileLookup", "true").load(path).select("content"))
    return archives.mapInArrow(_shape_batches, ZONE_SHAPES)
