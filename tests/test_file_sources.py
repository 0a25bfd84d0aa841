"""Reading the raw inputs from files and ingesting a landing folder incrementally."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from airlayer.sources.files import archive_file_lines, file_blocks, landing_listing, station_file_rows
from airlayer.streaming import live as live_stream
from airlayer.streaming.store import LayerStore
from tests.fixture import ARCHIVE_FILES, RECORDS, _doc


def _write(path: str, text: str, when: dt.datetime | None = None) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    if when is not None:
        ts = when.replace(tzinfo=dt.timezone.utc).timestamp()
        os.utime(path, (ts, ts))


def test_landing_folder_listing(spark, tmp_path):
    root = str(tmp_path / "feed_raw")
    _write(f"{root}/year=2026/month=09/day=01/aq_feed_20260901_103000_n00.json", _doc(RECORDS), dt.datetime(2026, 9, 1, 10, 30))
    _write(f"{root}/year=2026/month=09/day=01/notes.txt", "not a document")
    rows = landing_listing(spark, root).collect()
    assert [r["path"] for r in rows] == ["year=2026/month=09/day=01/aq_feed_20260901_103000_n00.json"]
    assert rows[0]["modification_time"] == dt.datetime(2026, 9, 1, 10, 30)
    assert rows[0]["content"].startswith("{")


def test_archive_files_as_lines(spark, tmp_path):
    root = str(tmp_path / "archive")
    for path, lines in ARCHIVE_FILES.items():
        _write(os.path.join(str(tmp_path), path), "\n".join(lines) + "\n")
    got = archive_file_lines(spark, root).orderBy("file_path", "line_no").collect()
    want = sorted((p.split("archive/", 1)[1], i, line) for p, ls in ARCHIVE_FILES.items() for i, line in enumerate(ls))
    assert [(r["file_path"], r["line_no"], r["line"]) for r in got] == want


def test_station_files_as_rows(spark, tmp_path):
    root = str(tmp_path / "station_info")
    _write(f"{root}/stations.csv", "file_name,state,city,station_location\nDL001,Delhi,Delhi,Alpha\nBR001,Bihar,Patna,\n")
    rows = station_file_rows(spark, root).orderBy("file_name").collect()
    assert [(r["file_name"], r["station_location"]) for r in rows] == [("BR001", None), ("DL001", "Alpha")]
    assert all(r["source_file"].endswith("stations.csv") for r in rows)


def test_landing_folder_stream_ingests_each_path_once(spark, tmp_path):
    root = str(tmp_path / "feed_raw")
    store = LayerStore(str(tmp_path / "layers"))
    first = f"{root}/year=2026/month=09/day=01/aq_feed_20260901_103000_n00.json"
    _write(first, _doc(RECORDS[:2]))
    live_stream.refresh_live(spark, live_stream.landing_folder_stream(spark, root), store)
    assert live_stream.silver_live_table(spark, store).count() == 2
    # A rewrite of an ingested path is not read again; a new file is.
    _write(first, _doc(RECORDS))
    _write(f"{root}/year=2026/month=09/day=02/aq_feed_20260902_103000_n00.json", _doc(RECORDS[:1]))
    live_stream.refresh_live(spark, live_stream.landing_folder_stream(spark, root), store)
    silver = live_stream.silver_live_table(spark, store)
    assert silver.count() == 3
    assert silver.filter(F.col("source_file").startswith("year=2026/month=09/day=02")).count() == 1


def test_batch_output_is_written_once(spark, tmp_path):
    from airlayer.streaming.store import write_batch

    target = str(tmp_path / "table")
    write_batch(spark.range(3), target, 0)
    # A replay of a committed batch writes nothing more.
    write_batch(spark.range(10), target, 0)
    assert spark.read.parquet(target).count() == 3
    # A batch folder left without a commit marker is replaced.
    partial = tmp_path / "table" / "batch_id=1"
    partial.mkdir()
    (partial / "part-0.parquet.tmp").write_text("partial")
    write_batch(spark.range(2), target, 1)
    assert spark.read.parquet(target).count() == 5


def test_snapshots_read_the_newest_version(spark, tmp_path):
    from airlayer.streaming.store import read_snapshot, replace_table

    target = str(tmp_path / "snap")
    replace_table(spark.range(3), target)
    replace_table(spark.range(7), target)
    assert read_snapshot(spark, target).count() == 7


def test_archive_folders_refresh_incrementally(spark, tmp_path):
    from airlayer.streaming import archive as arch

    archive_root, stations_root = str(tmp_path / "archive"), str(tmp_path / "station_info")
    store = LayerStore(str(tmp_path / "layers"))
    _write(f"{stations_root}/stations.csv", "file_name,state,city,station_location\nDL001,Delhi,Delhi,Alpha\nBR001,Bihar,Patna,Omega\n")
    _write(f"{archive_root}/d1/DL001.csv", "\n".join(ARCHIVE_FILES["archive/d1/DL001.csv"]) + "\n")

    def run():
        arch.refresh_archive(
            spark,
            arch.archive_folder_stream(spark, archive_root),
            arch.station_folder_stream(spark, stations_root),
            store,
            as_of=False,
        )

    run()
    assert arch.silver_archive_table(spark, store).count() == 4
    _write(f"{archive_root}/d2/BR001.csv", "\n".join(ARCHIVE_FILES["archive/d1/BR001.csv"]) + "\n")
    run()
    run()
    rows = arch.silver_archive_table(spark, store).collect()
    assert len(rows) == 6
    assert sorted({r["station"] for r in rows}) == ["Alpha", "Omega"]

    # A file that waits for its station row, which comes twice; then one more row for an old file.
    _write(f"{archive_root}/d2/ZZ999.csv", "\n".join(ARCHIVE_FILES["archive/d1/ZZ999.csv"]) + "\n")
    run()
    assert arch.silver_archive_table(spark, store).count() == 6
    _write(f"{stations_root}/more.csv", "file_name,state,city,station_location\nZZ999,Goa,Panaji,Zeta\nZZ999,Goa,Panaji,Zeta\nBR001,Bihar,Gaya,Psi\n")
    run()
    for _ in range(2):
        arch.repair_late_stations(spark, store)
        added = arch.repaired_readings(spark, store).collect()
        assert sorted((r["station"], r["pollutant_avg"]) for r in added) == [("Psi", 2.0), ("Psi", 120.0), ("Zeta", 33.0), ("Zeta", 33.0)]
        assert arch.silver_archive_table(spark, store).count() == 10


def test_station_files_may_have_any_number_of_columns(spark, tmp_path):
    names = [f"extra{i}" for i in range(70)] + ["file_name", "state", "city", "station_location"]
    cells = [str(i) for i in range(70)] + ["S1", "Goa", "Panaji", '"Main road, north"']
    (tmp_path / "wide.csv").write_text(",".join(names) + "\n" + ",".join(cells) + "\n")
    row = station_file_rows(spark, str(tmp_path)).first()
    assert (row["file_name"], row["state"], row["city"], row["station_location"]) == ("S1", "Goa", "Panaji", "Main road, north")
    assert row["other_columns"] == {f"extra{i}": str(i) for i in range(70)}


def test_the_first_of_equal_header_names_counts(spark, tmp_path):
    (tmp_path / "twice.csv").write_text("file_name,state,state,city,agency,agency\nS1,Goa,Kerala,Panaji,,B\n")
    row = station_file_rows(spark, str(tmp_path)).first()
    assert (row["state"], row["city"], row["other_columns"]) == ("Goa", "Panaji", {"agency": None})


def test_large_files_are_read_in_parts(spark, tmp_path):
    texts = {
        "d 1/a+b c.csv": "\n".join(f"line {i} {'x' * (i % 90)}" for i in range(5000)) + "\n",
        "d2/ü%20.CSV": "h\r\n\r\nlast", "d2/small.csv": "\n\na\n\n", "d2/empty.csv": "", "d2/other.txt": "no",
    }
    for name, text in texts.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lines = archive_file_lines(spark, str(tmp_path))
        found = {(r["file_path"], r["line_no"]): r["line"] for r in lines.collect()}
        blocks = file_blocks(spark.read, str(tmp_path), "a*.csv").select("block").distinct().count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    want = {
        (name, i): line.removesuffix("\r") for name, text in texts.items() if name.lower().endswith("csv") and text
        for i, line in enumerate(text.removesuffix("\n").split("\n"))
    }
    assert found == want and blocks > 5
