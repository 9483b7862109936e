"""Read the stored tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracelake import schemas
from tracelake.session import ensure_utc


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema.

    The declared schema keeps column types stable across files and lets
    Catalyst prune columns and push filters into the Parquet scan.
    """
    ensure_utc(spark)
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_layer(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a partitioned layer (for example Gold by station and day).

    Partition values are typed by the declared schema, never inferred, and
    files written with older column sets are united by name.  A missing layer
    gives an empty DataFrame rather than an error.
    """
    ensure_utc(spark)
    from pyspark.errors import AnalysisException

    try:
        return (spark.read.schema(schema).option("mergeSchema", "true")
                .option("basePath", path).parquet(path))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise
