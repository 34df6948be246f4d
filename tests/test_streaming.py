"""Streaming jobs: a stream stopped half-way and restarted from its checkpoint gives the batch result."""

from pathlib import Path

from footfall.streaming import common, log_dedupe, unique_10min

SCHEMA = log_dedupe.LOG_SCHEMA


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _log_rows():
    import datetime as dt

    t0 = dt.datetime(2026, 5, 4, 0, 0)
    day1 = [("2026-05-04", f"2026-05-04 10:0{i}:00", "a1", f"d{i % 2}", 50.0, "1", t0) for i in range(6)]
    late = [("2026-05-04", "2026-05-04 10:01:00", "a1", "d9", 50.0, "1", t0 + dt.timedelta(hours=50))]
    repeat = [day1[0]]  # exact repeat arriving later
    nulls = [("2026-05-05", "2026-05-05 10:00:00", "a1", None, None, "1", t0 + dt.timedelta(days=1))] * 2
    return day1, late + repeat + nulls


def test_dedupe_restart_gives_distinct_rows(spark, tmp_path: Path):
    first, second = _log_rows()
    src = str(tmp_path / "in")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _rows(spark, first).coalesce(1).write.parquet(src)
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
    common.run_to_end(log_dedupe.start(stream, out, ckpt))
    _rows(spark, second).coalesce(1).write.mode("append").parquet(src)
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
    common.run_to_end(log_dedupe.start(stream, out, ckpt))
    got = common.read_table(spark, out, SCHEMA + ", batch int").select(*log_dedupe.LOG_COLUMNS)
    want = _rows(spark, first + second).distinct()
    assert got.count() == want.count() == len(set(first + second))
    assert got.exceptAll(want).count() == 0


def test_stored_rows_are_looked_up_in_one_shuffle(spark, tmp_path: Path):
    """Repeats are dropped, with and without a load time, and rows are dealt out once, not again for the stored ones."""
    import datetime as dt

    at = dt.datetime(2026, 5, 4)
    old, timeless, later = (("2026-05-04", "2026-05-04 10:00:00", "a1", "x", 50.0, "1", t) for t in (at, None, at + dt.timedelta(hours=1)))
    out = str(tmp_path / "out")
    common.write_batch(_rows(spark, [old, timeless]), out, 0, ["date"])
    new = log_dedupe.new_rows(_rows(spark, [later, timeless, old, later]), out, 1)
    assert [tuple(r) for r in new.collect()] == [later]
    assert log_dedupe.new_rows(_rows(spark, [timeless]), out, 1).count() == 0
    assert new._jdf.queryExecution().sparkPlan().toString().count("Join") == 0
    assert new._jdf.queryExecution().executedPlan().initialPlan().toString().count("Exchange") == 1


def test_unique_10min_counts_late_rows(spark, tmp_path: Path):
    first, second = _log_rows()
    cfg = spark.createDataFrame([("p", "u", "A", "N", "a1", 60.0)],
                                "folder_name string, user_id string, place_id string, network_id string, "
                                "unit_id string, rssi_fx double")
    src = str(tmp_path / "in")
    keys, counts, ckpt = str(tmp_path / "k"), str(tmp_path / "c"), str(tmp_path / "ckpt")
    _rows(spark, first).coalesce(1).write.parquet(src)
    for batch in (None, second):
        if batch:
            _rows(spark, batch).coalesce(1).write.mode("append").parquet(src)
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
        common.run_to_end(unique_10min.start(stream, cfg, keys, counts, ckpt))
    got = {(r.unit_id, r.date, r.bucket): r.n for r in unique_10min.read_counts(spark, counts).collect()}
    # d0, d1 and the late d9 in the 10:00 bucket; the null rssi rows fail the cut-off
    assert got == {("a1", "2026-05-04", "2026-05-04 10:00:00"): 3}


def test_wrongly_dated_sighting_shuts_out_no_others(spark, tmp_path: Path):
    """One made-up sighting dated weeks ahead comes first; on-time rows of later days still count."""
    import datetime as dt

    at = dt.datetime(2026, 5, 4)
    pieces = [[("2026-05-30", "2026-05-30 10:00:00", "a1", "x", 50.0, "1", at)],
              [("2026-05-05", f"2026-05-05 10:0{i}:00", "a1", f"d{i}", 50.0, "1", at) for i in range(5)],
              [("2026-05-06", "2026-05-06 10:00:00", "a1", "d1", 50.0, "1", at)] * 2]
    cfg = spark.createDataFrame([("a1", 60.0)], "unit_id string, rssi_fx double")
    src, paths = str(tmp_path / "in"), [str(tmp_path / p) for p in ("keys", "counts", "ckpt")]
    for rows in pieces:
        _rows(spark, rows).coalesce(1).write.mode("append").parquet(src)
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
    common.run_to_end(unique_10min.start(stream, cfg, *paths))
    assert {r.date: r.n for r in unique_10min.read_counts(spark, paths[1]).collect()} == {"2026-05-30": 1, "2026-05-05": 5, "2026-05-06": 1}
