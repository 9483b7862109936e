"""Export jobs: files for mapping, model work, dashboards and reports, read back after writing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracelake.operators import risk, timeseries
from tracelake.session import fresh_dir
from tracelake.sources.tables import read_table

GEO_CSV = T.StructType([
    T.StructField("station", T.StringType()), T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()), T.StructField("depth", T.DoubleType()),
    T.StructField("amplitude_mean", T.DoubleType()), T.StructField("amplitude_std", T.DoubleType()),
])


# Spaces around texts and line breaks in them are part of them; "" is an empty text while nothing at all is a NULL.
CSV_WRITE = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CSV_READ = {**CSV_WRITE, "nullValue": "\0", "emptyValue": "", "multiLine": "true"}


def export_geo_csv(gold: DataFrame, path: str) -> None:
    """Located windows (lat and lon both non-zero) as CSV with a header."""
    (gold.filter((F.col("lat") != 0) & (F.col("lon") != 0))
     .select("station", F.col("lat").alias("latitude"), F.col("lon").alias("longitude"), "depth",
             F.col("mean_amplitude").alias("amplitude_mean"), F.col("std_dev_amplitude").alias("amplitude_std"))
     .write.options(**CSV_WRITE).csv(path))


def read_geo_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(GEO_CSV).options(**CSV_READ).csv(path)


def feature_dataset(gold: DataFrame, features: list[str], layer: str = "gold") -> DataFrame:
    """Event id, station, layer tag and the chosen feature columns of every window."""
    return gold.select(F.col("window_id").alias("event_id"), "station", F.lit(layer).alias("layer"),
                       *[F.col(c) for c in features])


def export_feature_dataset(dataset: DataFrame, path: str, fmt: str) -> None:
    """Write a feature dataset as CSV (with header) or Parquet."""
    writer = dataset.write
    if fmt == "csv":
        writer.options(**CSV_WRITE).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unsupported format {fmt}")


def read_feature_dataset(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    reader = spark.read.schema(schema)
    return reader.options(**CSV_READ).csv(path) if fmt == "csv" else reader.parquet(path)


def export_residuals(decomposed: DataFrame, path: str) -> None:
    """Residual records (date text, value) as JSON, one folder per series."""
    (decomposed.select("series", F.date_format("day", "yyyy-MM-dd").alias("date"),
                       F.col("resid").alias("resid_value"))
     .repartition("series").write.partitionBy("series").json(path))


RESIDUALS = T.StructType([T.StructField("date", T.StringType()), T.StructField("resid_value", T.DoubleType()),
                          T.StructField("series", T.StringType())])


def export_risk_report(scored: DataFrame, path: str, parameters: dict[str, str] | None = None,
                       metrics: dict[str, float] | None = None) -> None:
    """One JSON document: counts per level, every high-risk zone, and the caller's parameters and model metrics."""
    report = risk.risk_report(scored)
    for name, values, kind in (("parameters", parameters, "string"), ("metrics", metrics, "double")):
        if values is not None:
            pairs = [x for k, v in values.items() for x in (F.lit(k), F.lit(v).cast(kind))]
            report = report.withColumn(name, F.create_map(*pairs).cast(f"map<string,{kind}>"))
    report.coalesce(1).write.json(path)


REPORT = T.StructType([
    T.StructField("total_zones", T.LongType()), T.StructField("high", T.LongType()),
    T.StructField("medium", T.LongType()), T.StructField("low", T.LongType()),
    T.StructField("high_risk_zones", T.ArrayType(T.StructType([
        T.StructField("coordinates", T.StringType()), T.StructField("predicted_magnitude", T.DoubleType()),
        T.StructField("confidence", T.DoubleType()), T.StructField("risk_score", T.DoubleType())]))),
])


# Jobs ----------------------------------------------------------------------------

def export_geo_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the located windows as CSV and return the rows read back."""
    path = fresh_dir(spark, "geo-csv")
    export_geo_csv(read_table(spark, data_dir, "feature_windows"), path)
    return read_geo_csv(spark, path)


DATASET_FEATURES = ["mag", "depth", "mean_amplitude", "std_dev_amplitude", "count_peaks"]


def export_feature_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature dataset as CSV and as Parquet; both read back identically."""
    ds = feature_dataset(read_table(spark, data_dir, "feature_windows"), DATASET_FEATURES)
    base = fresh_dir(spark, "feature-dataset")
    export_feature_dataset(ds, f"{base}/csv", "csv")
    export_feature_dataset(ds, f"{base}/parquet", "parquet")
    csv = read_feature_dataset(spark, f"{base}/csv", "csv", ds.schema)
    parquet = read_feature_dataset(spark, f"{base}/parquet", "parquet", ds.schema)
    if csv.exceptAll(parquet).limit(1).count() or parquet.exceptAll(csv).limit(1).count():
        raise RuntimeError("CSV and Parquet exports differ")
    return parquet


def export_residuals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every series' residuals as JSON by series and return the records read back."""
    daily = timeseries.daily_amplitude(read_table(spark, data_dir, "traces"))
    path = fresh_dir(spark, "residuals")
    export_residuals(timeseries.linear_decompose(daily), path)
    # The folder of the empty series code reads back as NULL.
    return spark.read.schema(RESIDUALS).json(path).select(F.coalesce("series", F.lit("")).alias("series"), "date", "resid_value")


def export_risk_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the risk report and return it read back (one row)."""
    path = fresh_dir(spark, "risk-report")
    export_risk_report(risk.score_risk_zones(read_table(spark, data_dir, "risk_zones")), path)
    return spark.read.schema(REPORT).json(path)
