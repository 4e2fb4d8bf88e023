"""Readers of exported files."""

import csv
import gzip
import io
import zipfile

import pyarrow as pa

from tripmart import schemas
from tripmart.sources import files


def test_bike_csv_keeps_text_as_written(spark, tmp_path):
    names = schemas.RAW_BIKE.names
    # Made-up values that readers tend to change.
    texts = ["NA", "null", "nan", " spaced ", '"quoted", with comma', "back\\slash", "line\nbreak", "1234.10", ""]
    rows = [{n: "40.123456789012345" if n.endswith(("lat", "lng")) else text for n in names} for text in texts]
    rows[0]["start_lat"], rows[1]["start_lat"] = "NaN", ""
    orders = {"a.csv": names, "B.CSV": names[::-1], "c.csv.gz": names[4:] + names[:4]}
    for k, (name, order) in enumerate(orders.items()):
        opener = gzip.open if name.endswith("gz") else open
        with opener(tmp_path / name, "wt", newline="", encoding="utf-8") as file:
            writer = csv.DictWriter(file, order)
            writer.writeheader()
            writer.writerows(rows[k::3])
    got = files.scan_bike_csv(spark, str(tmp_path))
    assert got.schema.names == names

    def value(name, text):
        if text in ("", "NaN") and (name.endswith(("lat", "lng")) or text == ""):
            return None
        return float(text) if name.endswith(("lat", "lng")) else text

    want = [tuple(value(n, row[n]) for n in names) for row in rows]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))


def test_large_archive_members_are_read_in_pieces():
    # Made-up trips: one member of 30 MB that packs well, with one column in capitals and another missing.
    line = b"A1,2023-02-01 08:00:00,40.5,,\"two\nlines\"\n"
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("trips.csv", b"\xef\xbb\xbfRIDE_ID,started_at,start_lat,start_lng,start_station_name\n" + line * 700_000)
        archive.writestr("README.txt", "not a table")
    before, rows, most = pa.total_allocated_bytes(), 0, 0
    for piece in files._zip_csv_batches(iter([pa.record_batch({"content": [packed.getvalue()]})]), "*.csv", schemas.RAW_BIKE):
        if not rows:
            first = {k: v for k, v in piece.slice(0, 1).to_pylist()[0].items() if v is not None}
        rows, most = rows + piece.num_rows, max(most, pa.total_allocated_bytes() - before)
    assert rows == 700_000
    assert first == {"ride_id": "A1", "started_at": "2023-02-01 08:00:00", "start_lat": 40.5, "start_station_name": "two\nlines"}
    assert most < 25_000_000
