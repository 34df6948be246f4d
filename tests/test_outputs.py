"""Written outputs: per-date replacement, restart skipping and exact round trips."""

import os

from pyspark.sql import functions as F

from footfall.plans import jobs, ledger, outputs
from footfall.sources import beacon_csv, sinks, tables


def test_rewriting_a_date_replaces_only_that_date(spark, sf001, tmp_path):
    out = str(tmp_path / "counts")
    outputs.write_beacon_counts(spark, sf001, out)
    before = spark.read.parquet(out)
    n_before = before.count()
    day = sorted(r[0] for r in before.select("date").distinct().collect())[3]
    outputs.write_beacon_counts(spark, sf001, out, dates=[day])
    after = spark.read.parquet(out)
    assert after.count() == n_before
    assert "unit_id" in after.columns and os.path.isdir(os.path.join(out, "grain=daily"))
    # the expected table, recomputed directly
    want = jobs.beacon_preprocess(spark, sf001).withColumnRenamed("unique_id", "unit_id")
    assert after.select(*want.columns).exceptAll(want).count() == 0


def test_csv_export_round_trip(spark, sf001, tmp_path):
    out = str(tmp_path / "csv")
    jobs.export_daily_counts_csv(spark, sf001, out)
    back = spark.read.schema(jobs.COUNTS_CSV_SCHEMA).option("header", "true").csv(out)
    daily = jobs.beacon_preprocess(spark, sf001).filter("grain = 'daily'")
    want = daily.select("folder_name", "user_id", "place_id", F.col("unique_id").alias("unit_id"),
                        F.col("n").alias("daily_count"), F.substring("date", 1, 4).alias("year"),
                        F.substring("date", 1, 7).alias("month"), "date")
    assert back.count() == want.count()
    assert back.exceptAll(want.select(*back.columns)).count() == 0
    assert any(p.startswith("year=") for p in os.listdir(out))


def test_csv_reload_replaces_a_files_rows(spark, tmp_path):
    # invented sensor lines for the test
    lines = spark.createDataFrame(
        [("7_20260504.csv.gz", 1, "random", "mac", "timestamp", "rssi"),
         ("7_20260504.csv.gz", 2, "1", "aa:bb", "1777862706", "60"),
         ("7_20260504.csv.gz", 3, "1", "aa:bb", "17778x", "60"),
         ("7_20260504.csv.gz", 4, "1", "aa:cc", "1777862706", "-"),
         ("7_20260504.csv.gz", 5, "0", "aa:dd", "1777862706", "61"),
         ("8_20260504.csv.gz", 1, "1", "aa:ee", "1777862707", "62")],
        "file_name string, line_no int, random string, mac string, timestamp string, rssi string",
    )
    log, quar = str(tmp_path / "log"), str(tmp_path / "q")
    beacon_csv.load(lines, log, quar)
    beacon_csv.load(lines.filter(F.col("file_name").startswith("7_")), log, quar)
    rows = spark.read.parquet(log).collect()
    assert sorted((r.unit_id, r.device_id, r.datetime) for r in rows) == [
        ("7", "aa:bb", "2026-05-04 11:45:06"), ("8", "aa:ee", "2026-05-04 11:45:07")]
    reasons = sorted(r.reason for r in spark.read.parquet(quar).collect())
    assert reasons == ["bad_rssi", "bad_timestamp", "header"]


def test_backfill_skips_written_days(spark, sf001, tmp_path):
    out = str(tmp_path / "net")
    first = outputs.backfill_network(spark, sf001, out, "2026-05-08", days=3)
    assert first == ["2026-05-05", "2026-05-06", "2026-05-07"]
    assert outputs.backfill_network(spark, sf001, out, "2026-05-08", days=3) == []
    assert outputs.backfill_network(spark, sf001, out, "2026-05-09", days=3) == ["2026-05-08"]
    edges = spark.read.parquet(out).filter("kind = 'edge'")
    want = jobs.causality_ols(spark, sf001).filter(F.col("date").isin("2026-05-05", "2026-05-06"))
    got = edges.filter(F.col("date").isin("2026-05-05", "2026-05-06")).select(
        "folder_name", "date", "origin", "destination", F.col("value").alias("influence"))
    assert got.exceptAll(want.select(*got.columns)).count() == 0 and got.count() == want.count()


def test_tasks_are_pending_until_finished(spark, tmp_path):
    path = str(tmp_path / "ledger")
    tasks = spark.createDataFrame([("a", "2026-05-04"), ("a", "2026-05-05"), ("b", "2026-05-04")], "run_id string, date string")
    left = lambda: sorted(map(tuple, ledger.pending(tasks, path, ["run_id", "date"]).collect()))
    assert len(left()) == 3
    ledger.mark(tasks, path, False)
    assert len(left()) == 3
    ledger.mark(tasks.filter("run_id = 'a'"), path, True)
    assert left() == [("b", "2026-05-04")]
    ledger.mark(tasks.limit(1), path, False)  # begun again and stopped midway
    assert left() == [("a", "2026-05-04"), ("b", "2026-05-04")]


def folder_dates(path):
    return sorted(p.split("=")[1] for p in os.listdir(path) if p.startswith("date="))


def test_every_writer_keeps_the_days_of_other_runs(spark, sf001, tmp_path):
    """Two runs over the logs of different days, into the same folders."""
    days, edge = ["2026-05-04", "2026-05-05"], ("mall", "a", "b", 0.5)
    for day in days:
        root = str(tmp_path / day)
        for table in ("sightings", "gps_contacts"):
            tables.read_table(spark, sf001, table).filter(F.col("date") == day).write.parquet(f"{root}/{table}.parquet")
        for table in ("unit_config", "place_config"):
            tables.read_table(spark, sf001, table).write.parquet(f"{root}/{table}.parquet")
        outputs.write_beacon_counts(spark, root, str(tmp_path / "beacon"))
        outputs.write_gps_counts(spark, root, str(tmp_path / "gps"))
        outputs.write_visitor_estimates(spark, root, str(tmp_path / "visitors"))
        outputs.write_gps_visitor_estimates(spark, root, str(tmp_path / "gps_visitors"))
        outputs.write_network(spark, root, str(tmp_path / "network"))
        outputs.write_late_changes(spark, root, str(tmp_path / "late"))
        edges = spark.createDataFrame([(edge[0], day, *edge[1:]), (edge[0], day, "b", "c", 1.0)], "folder_name string, date string, origin string, destination string, influence double")
        numbers = spark.createDataFrame([(edge[0], day, None, u, 9) for u in "abc"], "folder_name string, date string, hour string, unique_id string, visitor_number int")
        outputs.write_migration_paths(edges, str(tmp_path / "paths"))
        outputs.write_people_paths(edges, numbers, str(tmp_path / "people"))
        hourly = edges.withColumn("datetime", F.concat("date", F.lit(" 09:00:00"))).drop("date")
        outputs.write_people_paths_by_hour(hourly, numbers.withColumn("hour", F.lit("9")), str(tmp_path / "by_hour"))
    for folder in ("beacon/grain=daily", "beacon/grain=1min", "gps/grain=hourly", "visitors/grain=daily", "gps_visitors/grain=hourly", "network/kind=edge",
                   "network/kind=centrality", "paths/stops=3", "people/stops=2", "people/stops=3", "by_hour/stops=2", "by_hour/stops=3"):
        assert folder_dates(tmp_path / folder) == days, folder
        assert all(spark.read.parquet(str(tmp_path / folder / f"date={d}")).count() for d in days), folder


def test_only_days_with_late_rows_are_counted_again(spark, sf001, tmp_path):
    """The counts were made from a log without the rows that came late."""
    early, out, late = str(tmp_path / "early"), str(tmp_path / "counts"), str(tmp_path / "late")
    log = tables.read_table(spark, sf001, "sightings")
    changed = jobs.late_count_changes(spark, sf001)
    day = changed.agg(F.min("date")).first()[0]
    log.filter(F.unix_date(F.to_date("loaded_at")) <= F.unix_date(F.to_date("date"))).write.parquet(f"{early}/sightings.parquet")
    tables.read_table(spark, sf001, "unit_config").write.parquet(f"{early}/unit_config.parquet")
    outputs.write_beacon_counts(spark, early, out)
    outputs.write_late_changes(spark, sf001, late)
    again = outputs.rerun_late_days(spark, sf001, late, out)
    assert day in again and set(again) <= {r.date for r in changed.select("date").distinct().collect()}
    assert outputs.rerun_late_days(spark, sf001, late, out) == []
    want = jobs.beacon_preprocess(spark, sf001).filter(F.col("date").isin(again)).withColumnRenamed("unique_id", "unit_id")
    assert spark.read.parquet(out).filter(F.col("date").isin(again)).select(want.columns).exceptAll(want).isEmpty()


LINES = "file_name string, line_no int, random string, mac string, timestamp string, rssi string"


def test_odd_timestamps_are_set_aside(spark):
    # made-up lines: milliseconds, microseconds, 20 digits, a negative time and a plain one
    times = ["1777862706000", "1777862706000000", "12345678901234567890", "-5", "1777862706"]
    lines = spark.createDataFrame([("7_20260504.csv.gz", i, "1", "aa", t, "60") for i, t in enumerate(times)], LINES)
    assert [r.datetime for r in beacon_csv.good_rows(lines).orderBy("datetime").collect()] == ["1970-01-01 08:59:55", "2026-05-04 11:45:06"]
    assert {r.line_no for r in beacon_csv.quarantine(lines).collect()} == {0, 1, 2}


def test_corrected_file_replaces_rows_and_quarantine(spark, tmp_path):
    # made-up lines: the first version has a bad line and a row on another day
    name, log, quar = "7_20260504.csv.gz", str(tmp_path / "log"), str(tmp_path / "q")
    first = spark.createDataFrame([(name, 1, "1", "aa", "1777862706", "-"), (name, 2, "1", "aa", "1777962706", "60")], LINES)
    second = spark.createDataFrame([(name, 1, "1", "aa", "1777862706", "60")], LINES)
    beacon_csv.load(first, log, quar)
    beacon_csv.load(second, log, quar)
    assert [r.datetime for r in spark.read.parquet(log).collect()] == ["2026-05-04 11:45:06"]
    assert spark.read.parquet(quar).count() == 0


def test_reading_sensor_files(spark, tmp_path):
    import gzip

    for unit in "78":  # made-up lines
        with gzip.open(tmp_path / f"{unit}_20260504.csv.gz", "wt") as f:
            f.write("random,mac,timestamp,rssi\n1,aa,1777862706,60\n1,ab,1777862707,61\n")
    rows = beacon_csv.read_lines_csv(spark, str(tmp_path)).orderBy("file_name", "line_no").collect()
    assert [(r.file_name[0], r.line_no, r.mac) for r in rows] == [(u, i, m) for u in "78" for i, m in ((1, "mac"), (2, "aa"), (3, "ab"))]


def test_rerun_empties_a_date_that_lost_its_rows(spark, tmp_path):
    out = str(tmp_path / "t")
    rows = spark.createDataFrame([("2026-05-04", 1), ("2026-05-05", 2)], "date string, n int")
    sinks.write_partitioned(rows, out)
    sinks.write_partitioned(rows.filter("n = 9"), out, covers=[{"date": "2026-05-05"}])
    assert [(str(r.date), r.n) for r in spark.read.parquet(out).collect()] == [("2026-05-04", 1)]


def test_large_date_is_written_by_several_tasks(spark, tmp_path):
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(key, "200k")
    try:
        rows = spark.range(300_000, numPartitions=8).select(F.lit("2026-05-04").alias("date"), F.sha2(F.col("id").cast("string"), 256).alias("x"))
        sinks.write_partitioned(rows, str(tmp_path / "t"))
    finally:
        spark.conf.unset(key)
    assert len([f for f in os.listdir(tmp_path / "t" / "date=2026-05-04") if f.endswith(".parquet")]) > 1


def test_half_written_day_is_computed_again(spark, sf001, tmp_path):
    out = str(tmp_path / "net")
    assert outputs.backfill_network(spark, sf001, out, "2026-05-06", days=1) == ["2026-05-05"]
    os.rename(f"{out}/kind=centrality/date=2026-05-05", tmp_path / "lost")
    assert outputs.backfill_network(spark, sf001, out, "2026-05-06", days=1) == ["2026-05-05"]
    assert os.path.isdir(f"{out}/kind=centrality/date=2026-05-05")


def test_csv_keeps_outer_spaces(spark, tmp_path):
    rows = spark.createDataFrame([("2026-05-04", " a ")], "date string, unit_id string")
    sinks.write_csv_partitioned(rows, str(tmp_path / "c"))
    assert spark.read.option("header", "true").csv(str(tmp_path / "c")).first().unit_id == " a "
