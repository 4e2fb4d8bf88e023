"""The inputs every analysis starts from, as lazy DataFrames over one folder of raw tables.

``Inputs`` exposes the raw tables and their landed forms (the rows the ingest jobs would
write), computed as plans rather than read from a warehouse, so an analysis reads the
raw Parquet files once with column pruning and needs no earlier load.

The zone grid index depends only on the zone map; it is built once per session and
zone file and reused.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.jobs import landing
from tripmart.operators import spatial
from tripmart.operators.rows import with_row_ids
from tripmart.session import scratch_path
from tripmart.sources import raw

_INDEXES: dict[tuple[int, str], spatial.GridIndex] = {}


def zone_index(spark: SparkSession, zones_path: str, zones: DataFrame) -> spatial.GridIndex:
    key = (id(spark.sparkContext), zones_path)
    if key not in _INDEXES:
        _INDEXES[key] = spatial.build_grid_index(zones)
    return _INDEXES[key]


@dataclass
class Inputs:
    spark: SparkSession
    folder: str
    _cache: dict = field(default_factory=dict)

    @cached_property
    def raw_bike(self) -> DataFrame:
        return raw.read_bike_trips(self.spark, self.folder)

    @cached_property
    def raw_taxi(self) -> DataFrame:
        return raw.read_taxi_trips(self.spark, self.folder)

    @cached_property
    def raw_zones(self) -> DataFrame:
        return raw.read_zones(self.spark, self.folder)

    @cached_property
    def raw_weather(self) -> DataFrame:
        return raw.read_weather(self.spark, self.folder)

    @cached_property
    def index(self) -> spatial.GridIndex:
        return zone_index(self.spark, raw.table_path(self.folder, "taxi_zones"), self.raw_zones)

    @cached_property
    def bike_split(self) -> landing.Split:
        return landing.bike_rows(self.raw_bike, self.index)

    @cached_property
    def bike(self) -> DataFrame:
        """Landed bike rows (times, duration, zones), repeats kept.

        Written once as Parquet under the shared checkpoint folder, as the landing table
        would be: analyses refer to these rows several times, each time to a few columns, and
        would otherwise repeat the polygon tests."""
        path = scratch_path(self.spark, "landed-bike")
        self.bike_split.landed.write.parquet(path)
        return self.spark.read.schema(schemas.LANDING_BIKE).parquet(path)

    @cached_property
    def bike_timed(self) -> DataFrame:
        """Landed bike rows without zones, for analyses that need no zone."""
        return landing.bike_timed_rows(self.raw_bike).landed

    @cached_property
    def taxi(self) -> DataFrame:
        """Landed taxi rows with unique ids."""
        rows = landing.taxi_rows(self.raw_taxi)
        return with_row_ids(rows, "yellowtaxi_trip_id").select(
            *[f.name for f in schemas.LANDING_TAXI.fields])

    @cached_property
    def weather(self) -> DataFrame:
        """Landed weather rows with unique ids."""
        rows = landing.weather_rows(self.raw_weather).landed
        return with_row_ids(rows, "weather_id").select(
            *[f.name for f in schemas.LANDING_WEATHER.fields])

    @cached_property
    def zone_boroughs(self) -> DataFrame:
        """(LocationID, borough): the smallest non-NULL borough over a zone's records."""
        return self.raw_zones.groupBy("LocationID").agg(F.min("borough").alias("borough"))


def load(spark: SparkSession, folder: str) -> Inputs:
    return Inputs(spark, folder)
