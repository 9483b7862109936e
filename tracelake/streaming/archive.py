"""Streaming ingestion of a station archive: compressed volumes and inventories that come in any order.

Volumes are decoded once and appended in counts, by year and month, together with the records that could
not be used.  Inventories are appended beside them.  A third stream reads both and joins every trace with
the responses of its channel: Spark keeps whichever side came first as state, so a trace gets its gain
when the inventory arrives months later.  Gains are appended by the trace's year and month too, and
``read_traces`` applies them.  No written trace is ever rewritten, and each stream resumes from its own
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.session import ensure_utc
from tracelake.sources import volumes
from tracelake.sources.volumes import CODES, LAYER, RESPONSES

GAINS = "path string, trace int, since_us bigint, gain double, input_units string, year int, month int"


def ingest(files: DataFrame, layer: str) -> None:
    """Take in all files that the stream ``files`` has not delivered to ``layer`` yet, then return.

    The state of the third stream holds one narrow row per trace and response, for good: an inventory may
    come at any time.
    """
    spark = files.sparkSession
    ensure_utc(spark)

    def run(rows: DataFrame, name: str, *by: str) -> None:
        writer = rows.writeStream.format("parquet").option("path", f"{layer}/{name}").option("checkpointLocation", f"{layer}/checkpoints/{name}")
        (writer.partitionBy(*by) if by else writer).trigger(availableNow=True).start().awaitTermination()

    run(volumes.decode_volumes(files), "traces", "damaged", "year", "month")
    run(volumes.responses(files), "responses")
    written = lambda name, schema: spark.readStream.schema(schema).parquet(f"{layer}/{name}")
    traces = written("traces", LAYER).where("NOT damaged").select("path", "trace", *CODES, F.unix_micros("starttime").alias("start_us"), "year", "month")
    run(volumes.gains(traces, written("responses", RESPONSES)).select(*(c.split()[0] for c in GAINS.split(", "))), "gains", "year", "month")


def read_traces(spark: SparkSession, layer: str) -> DataFrame:
    """All traces of an archive layer: in m/s where a response is known (the latest that holds), else in counts."""
    ensure_utc(spark)
    latest = (spark.read.schema(GAINS).parquet(f"{layer}/gains").groupBy("year", "month", "path", "trace")
              .agg(F.max(F.struct("since_us", "gain"))["gain"].alias("gain")))
    traces = spark.read.schema(LAYER).parquet(f"{layer}/traces").where("NOT damaged").join(latest, ["year", "month", "path", "trace"], "left")
    gain = F.coalesce("gain", F.lit(1.0))
    return traces.select("path", "trace", *CODES, "starttime", "endtime", "sampling_rate", "npts", (F.col("max_amplitude") / F.abs(gain)).alias("max_amplitude"),
                         F.when(F.col("gain").isNull(), "counts").otherwise("m/s").alias("signal_unit"),
                         F.transform("waveform_samples", lambda x: x / gain).alias("waveform_samples"))


def read_quarantine(spark: SparkSession, layer: str) -> DataFrame:
    """(path, record_offset, problem) of every record, file and inventory that could not be used."""
    ensure_utc(spark)
    records = spark.read.schema(LAYER).parquet(f"{layer}/traces").where("damaged").select("path", "record_offset", "problem")
    unread = spark.read.schema(RESPONSES).parquet(f"{layer}/responses").where("station IS NULL")
    return records.unionByName(unread.select(F.concat("stem", F.lit(".xml")).alias("path"), F.lit(None).cast("bigint").alias("record_offset"),
                                             F.lit("the inventory has no channel that can be read").alias("problem")))
