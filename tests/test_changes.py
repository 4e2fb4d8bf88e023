"""Running reports and merges that meet late rows, restarts and writes that stop midway."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.jobs import pipeline
from tripmart.plans.inputs import load
from tripmart.session import scratch_path
from tripmart.sinks.warehouse import Warehouse
from tripmart.sources import raw


def add_file(rows, folder, name):
    """One Parquet file ``name`` in ``folder``, as an arriving export would add it."""
    part = f"{folder}/parts-{name}"
    rows.coalesce(1).write.parquet(part)
    os.makedirs(f"{folder}/feed", exist_ok=True)
    file = next(f for f in os.listdir(part) if f.endswith(".parquet"))
    shutil.copy(f"{part}/{file}", f"{folder}/feed/{name}.parquet")


@pytest.fixture(scope="module")
def late_feed(spark, small, tmp_path_factory):
    """Bike trips in three files, the latest days first, so that most rows come weeks late;
    the last file also repeats some rows of the first."""
    folder = str(tmp_path_factory.mktemp("late"))
    bikes = raw.read_bike_trips(spark, small)
    day = F.substring("started_at", 9, 2)
    parts = [bikes.where(day > "20"), bikes.where((day > "10") & (day <= "20")),
             bikes.where(day.isNull() | (day <= "10")).unionByName(bikes.where(day > "28"))]
    return folder, parts


def test_merge_that_fails_midway_loses_no_rows(spark):
    wh = Warehouse(spark, scratch_path(spark, "merge"))
    fields = schemas.LANDING_WEATHER

    def merge(sql):
        source = spark.sql(sql).select(*[F.col(f.name).cast(f.dataType) for f in fields.fields])
        rows = pipeline.upsert_into(wh, source, "weather", fields, "date", ["weather_id"])
        return sorted((r.weather_id, str(r.date)) for r in rows.collect())

    first = "select id weather_id, date_add(date'2023-02-01', int(id)) date, 1d AWND, 1d PRCP, 1d TAVG from range(4)"
    later = first.replace("select id", "select id + 10").replace("range(4)", "range(2, 6)")
    assert [r[0] for r in merge(first)] == [0, 1, 2, 3]
    with pytest.raises(Exception, match="stopped"):
        merge(later.replace("1d AWND", "if(id = 5, double(raise_error('stopped')), 1d) AWND"))
    for _ in range(2):
        assert [r[0] for r in merge(later)] == [0, 1, 12, 13, 14, 15]
    assert wh.read("merge", "weather").count() == 8
