"""File layouts: config CSVs keep ids as text, written tables read back exactly."""

import pytest
from pyspark.sql import functions as F

from footfall.plans import jobs, outputs
from footfall.sources import files


def test_config_csv_keeps_ids_as_text(spark, tmp_path):
    path = tmp_path / "units.csv"
    # invented config rows for the test; '0301' must keep its leading zero
    path.write_text("folder_name,user_id,place_id,network_id,unit_id,rssi_fx\n"
                    "mall,7,0301,N1,0301,60\nmall,7,0302,N1,12,55.5\n")
    df = files.read_config_csv(spark, str(path), "unit")
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [("mall", "7", "0301", "N1", "0301", 60.0), ("mall", "7", "0302", "N1", "12", 55.5)]
    assert dict(df.dtypes)["unit_id"] == "string"


def test_config_csv_of_another_layout_fails(spark, tmp_path):
    path = tmp_path / "places.csv"
    path.write_text("folder_name,user_id,place_id,network_id,apothem\nmall,7,p1,N1,90\n")
    with pytest.raises(Exception):
        files.read_config_csv(spark, str(path), "unit").collect()


def test_minute_counts_read_back_for_listed_units(spark, sf001, tmp_path):
    out = str(tmp_path / "counts")
    day = "2026-05-06"
    outputs.write_beacon_counts(spark, sf001, out, dates=[day])
    want_all = jobs.beacon_preprocess(spark, sf001).filter((F.col("grain") == "1min") & (F.col("date") == day))
    units = want_all.select("unique_id").distinct().orderBy("unique_id").limit(3)
    got = files.read_grain_counts(spark, out, "1min", units, "unit_id", dates=[day])
    want = want_all.join(units, "unique_id", "left_semi")
    cols = ["folder_name", "user_id", "place_id", "unique_id", "date", "bucket", "n"]
    assert got.count() == want.count() > 0
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0


def test_network_csv_pair_round_trip(spark, tmp_path):
    # invented network rows for the test
    net = spark.createDataFrame(
        [("f", "2026-05-04", "edge", "a", "b", 0.1234), ("f", "2026-05-04", "edge", "b", "a", 0.0),
         ("f", "2026-05-04", "centrality", "a", "a", 1.0), ("f", "2026-05-04", "centrality", "b", "b", 1.0),
         ("g", "2026-05-05", "edge", "x", "x", 0.0), ("g", "2026-05-05", "centrality", "x", "x", 1.0)],
        "folder_name string, date string, kind string, origin string, destination string, value double",
    )
    out = str(tmp_path / "net")
    files.write_network_csv(net, out)
    edges, cent = files.read_network_csv(spark, out)
    assert sorted((str(r.date), r.folder_name, r.origin, r.destination, r.influence) for r in edges.collect()) == [
        ("2026-05-04", "f", "a", "b", 0.1234), ("2026-05-04", "f", "b", "a", 0.0), ("2026-05-05", "g", "x", "x", 0.0)]
    assert sorted((str(r.date), r.unique_id, r.score) for r in cent.collect()) == [
        ("2026-05-04", "a", 1.0), ("2026-05-04", "b", 1.0), ("2026-05-05", "x", 1.0)]
    one_day, _ = files.read_network_csv(spark, out, dates=["2026-05-05"])
    assert one_day.count() == 1


def test_named_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("a", 1.5), ("b", None)], "place string, v double")
    files.write_named_csv(df, str(tmp_path), "2026-05-04", "visitors")
    back = files.read_named_csv(spark, str(tmp_path), "2026-05-04", "visitors", "place string, v double")
    assert sorted(back.collect(), key=lambda r: r.place) == sorted(df.collect(), key=lambda r: r.place)
    assert (tmp_path / "2026-05-04_visitors.csv").is_dir()
