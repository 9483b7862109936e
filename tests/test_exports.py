"""Export jobs: what is read back equals what was meant to be written."""

from __future__ import annotations

from pyspark.sql import functions as F

from tracelake.operators import risk, timeseries
from tracelake.plans import exports
from tracelake.sources.tables import read_table


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_geo_csv_round_trip(spark, sf001):
    gold = read_table(spark, sf001, "feature_windows")
    want = gold.filter((F.col("lat") != 0) & (F.col("lon") != 0)).select(
        "station", F.col("lat").alias("latitude"), F.col("lon").alias("longitude"), "depth",
        F.col("mean_amplitude").alias("amplitude_mean"), F.col("std_dev_amplitude").alias("amplitude_std"))
    assert _same(exports.export_geo_csv_job(spark, sf001), want)


def test_feature_dataset_round_trip(spark, sf001):
    got = exports.export_feature_dataset_job(spark, sf001)
    want = exports.feature_dataset(read_table(spark, sf001, "feature_windows"), exports.DATASET_FEATURES)
    assert got.columns == ["event_id", "station", "layer", *exports.DATASET_FEATURES] and _same(got, want)


def test_residuals_round_trip(spark, sf001):
    got = exports.export_residuals_job(spark, sf001)
    dec = timeseries.linear_decompose(timeseries.daily_amplitude(read_table(spark, sf001, "traces")))
    want = dec.select("series", F.date_format("day", "yyyy-MM-dd").alias("date"), F.col("resid").alias("resid_value"))
    assert _same(got, want)


def test_risk_report(spark, sf001):
    report = exports.export_risk_report_job(spark, sf001).collect()
    assert len(report) == 1
    r = report[0]
    scored = risk.score_risk_zones(read_table(spark, sf001, "risk_zones"))
    assert r["high"] == len(r["high_risk_zones"]) == scored.filter("risk_level = 'high'").count()
    scores = [z["risk_score"] for z in r["high_risk_zones"]]
    assert scores == sorted(scores, reverse=True)
    assert all("°, " in z["coordinates"] for z in r["high_risk_zones"])


def test_line_breaks_in_a_station_code_stay_in_one_row(spark, tmp_path):
    codes = ["a\nb", "c\r\nd", 'q"\n"', " e ", "", "f"]
    rows = spark.createDataFrame([(f"{k}", s, "gold", 1.5) for k, s in enumerate(codes)], "event_id string, station string, layer string, mag double")
    exports.export_feature_dataset(rows, str(tmp_path / "csv"), "csv")
    assert _same(exports.read_feature_dataset(spark, str(tmp_path / "csv"), "csv", rows.schema), rows)
