"""Risk zones: scores, levels, the fixed world grid, summaries and the report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.functions import scoring
from tracelake.operators.ordering import page

HIGH_RISK = 0.66


def score_risk_zones(zones: DataFrame) -> DataFrame:
    """Score every zone from its four features; NULL score when any feature is NULL."""
    score = scoring.risk_score(F.col("features"))
    return zones.select("id", "latitude", "longitude", "depth", "confidence", score.alias("risk_score")) \
        .withColumn("predicted_magnitude", scoring.predicted_magnitude(F.col("risk_score"))) \
        .withColumn("risk_level", scoring.risk_level(F.col("risk_score")))


def risk_zone_summary(scored: DataFrame) -> DataFrame:
    """Zone count, count per level, unscored zones and the highest predicted magnitude."""
    lvl = F.col("risk_level")
    return scored.agg(
        F.count(F.lit(1)).alias("total_zones"), F.count_if(lvl == "high").alias("high"),
        F.count_if(lvl == "medium").alias("medium"), F.count_if(lvl == "low").alias("low"),
        F.count_if(F.col("risk_score").isNull()).alias("unscored"),
        F.max("predicted_magnitude").alias("max_predicted_magnitude"))


def top_risk_zones(scored: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` high-risk zones with the largest score (ties by id), ranked."""
    high = scored.filter(F.col("risk_score") >= HIGH_RISK)
    top = page(high, [F.col("risk_score").desc(), F.col("id").asc()], 1, k)
    return top.select(F.col("position").alias("rank"), "id", "latitude", "longitude", "confidence",
                      "risk_score", "predicted_magnitude")


def risk_grid(scored: DataFrame, lat_step: int = 10, lat_max: int = 30, lon_step: int = 20,
              lon_max: int = 140) -> DataFrame:
    """Fixed grid of cells, each taking its matching zone with the smallest id.

    A zone matches a cell when |Δlat| < lat_step/2 and |Δlon| < lon_step/2,
    both strict, so only the nearest grid point can match: zones are snapped
    to it and joined on the cell, never compared with every cell.
    """
    z = scored.filter(F.col("risk_score").isNotNull())
    clat = (F.round(F.col("latitude") / lat_step) * lat_step).cast("int")
    clon = (F.round(F.col("longitude") / lon_step) * lon_step).cast("int")
    snapped = (z.withColumn("lat", clat).withColumn("lon", clon)
               .filter((F.abs(F.col("latitude") - F.col("lat")) < lat_step / 2)
                       & (F.abs(F.col("longitude") - F.col("lon")) < lon_step / 2)
                       & (F.abs(F.col("lat")) <= lat_max) & (F.abs(F.col("lon")) <= lon_max)))
    best = (snapped.groupBy("lat", "lon")
            .agg(F.min_by(F.struct(F.col("id").alias("zone_id"), "risk_level", "risk_score",
                                   "predicted_magnitude"), F.col("id")).alias("_z"))
            .select("lat", "lon", "_z.*"))
    spark = scored.sparkSession
    cells = (spark.range(1)
             .select(F.explode(F.sequence(F.lit(-lat_max), F.lit(lat_max), F.lit(lat_step))).alias("lat"))
             .select("lat", F.explode(F.sequence(F.lit(-lon_max), F.lit(lon_max), F.lit(lon_step))).alias("lon")))
    return (cells.join(F.broadcast(best), on=["lat", "lon"], how="left")
            .select(F.col("lat").cast("int"), F.col("lon").cast("int"), "zone_id",
                    F.coalesce("risk_level", F.lit("low")).alias("risk_level"),
                    F.coalesce("risk_score", F.lit(0.0)).alias("risk_score"),
                    F.coalesce("predicted_magnitude", F.lit(4.0)).alias("predicted_magnitude")))


def risk_report(scored: DataFrame) -> DataFrame:
    """One row: zone counts per level and every high zone, ordered by score then id.

    The high-zone list is built by one aggregate into a single document, as a
    report must be; it holds only the high zones' five display fields.
    """
    high = F.col("risk_level") == "high"
    coords = F.format_string("%.2f°, %.2f°", F.round("latitude", 2), F.round("longitude", 2))
    entry = F.struct((-F.col("risk_score")).alias("_k"), F.col("id").alias("_id"), coords.alias("coordinates"),
                     F.col("predicted_magnitude"), F.col("confidence"), F.col("risk_score"))
    agg = scored.agg(
        F.count(F.lit(1)).alias("total_zones"), F.count_if(high).alias("high"),
        F.count_if(F.col("risk_level") == "medium").alias("medium"),
        F.count_if(F.col("risk_level") == "low").alias("low"),
        F.sort_array(F.collect_list(F.when(high, entry))).alias("_zones"))
    return agg.select("total_zones", "high", "medium", "low", F.transform("_zones", lambda e: F.struct(
        e["coordinates"].alias("coordinates"), e["predicted_magnitude"].alias("predicted_magnitude"),
        e["confidence"].alias("confidence"), e["risk_score"].alias("risk_score"))).alias("high_risk_zones"))


SCORED_CTE = """
scored AS (
  SELECT id, latitude, longitude, depth, confidence,
         0.4 * features.activity + 0.3 * features.proximity + 0.2 * features.frequency
           + 0.1 * features.energy AS risk_score
  FROM risk_zones),
lv AS (
  SELECT *, round(4 + 4 * risk_score, 2) AS predicted_magnitude,
         CASE WHEN risk_score IS NULL THEN NULL WHEN risk_score < 0.33 THEN 'low'
              WHEN risk_score < 0.66 THEN 'medium' ELSE 'high' END AS risk_level
  FROM scored)
"""

SCORE_RISK_ZONES_SQL = "WITH " + SCORED_CTE + """
SELECT id, latitude, longitude, depth, confidence, risk_score, predicted_magnitude, risk_level FROM lv
"""

RISK_ZONE_SUMMARY_SQL = "WITH " + SCORED_CTE + """
SELECT count(*)::BIGINT AS total_zones, count(*) FILTER (WHERE risk_level = 'high')::BIGINT AS high,
       count(*) FILTER (WHERE risk_level = 'medium')::BIGINT AS medium,
       count(*) FILTER (WHERE risk_level = 'low')::BIGINT AS low,
       count(*) FILTER (WHERE risk_score IS NULL)::BIGINT AS unscored,
       max(predicted_magnitude) AS max_predicted_magnitude
FROM lv
"""

TOP_RISK_ZONES_SQL = "WITH " + SCORED_CTE + """
, r AS (SELECT *, row_number() OVER (ORDER BY risk_score DESC, id) AS rank FROM lv WHERE risk_score >= 0.66)
SELECT rank::INTEGER AS rank, id, latitude, longitude, confidence, risk_score, predicted_magnitude
FROM r WHERE rank <= 10
"""

RISK_GRID_SQL = "WITH " + SCORED_CTE + """
, cells AS (SELECT a.lat, b.lon FROM range(-30, 31, 10) a(lat), range(-140, 141, 20) b(lon)),
m AS (
  SELECT c.lat, c.lon, z.id, z.risk_level, z.risk_score, z.predicted_magnitude,
         row_number() OVER (PARTITION BY c.lat, c.lon ORDER BY z.id) AS k
  FROM cells c JOIN lv z ON abs(z.latitude - c.lat) < 5 AND abs(z.longitude - c.lon) < 10
  WHERE z.risk_score IS NOT NULL)
SELECT c.lat::INTEGER AS lat, c.lon::INTEGER AS lon, m.id AS zone_id, coalesce(m.risk_level, 'low') AS risk_level,
       coalesce(m.risk_score, 0.0) AS risk_score, coalesce(m.predicted_magnitude, 4.0) AS predicted_magnitude
FROM cells c LEFT JOIN m ON m.lat = c.lat AND m.lon = c.lon AND m.k = 1
"""


def recurrence_by_region(events: DataFrame, first_year: int = 2000, last_year: int = 2018, least_mag: float = 4.0,
                         critical_mag: float = 6.0) -> DataFrame:
    """Observed hazard per region of 10 by 20 degrees: yearly rate, b-value and yearly critical earthquakes.

    ``events`` holds one row per event (see ``catalogs.upsert_feed_events``).  The b-value is the maximum
    likelihood estimate from the mean magnitude above ``least_mag``; it is NULL when all are equal to it.
    """
    years = last_year - first_year + 1
    lon = (F.floor((F.col("longitude") + 10) / 20) * 20).cast("int")
    regions = (events.where((F.col("event_type") == "earthquake") & (F.col("mag") >= least_mag)
                            & F.year("time").between(first_year, last_year)
                            & F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
               .groupBy((F.floor((F.col("latitude") + 5) / 10) * 10).cast("int").alias("lat"),
                        F.when(lon == 180, -180).otherwise(lon).alias("lon"))
               .agg(F.count(F.lit(1)).alias("n_events"), F.max("mag").alias("max_mag"), F.avg("mag").alias("mean")))
    rate, b = F.col("n_events") / years, F.when(F.col("mean") > least_mag, F.log10(F.exp(F.lit(1.0))) / (F.col("mean") - least_mag))
    return regions.select("lat", "lon", "n_events", rate.alias("annual_rate"), "max_mag", b.alias("b_value"),
                          (b / F.sqrt("n_events")).alias("b_error"), (rate * F.pow(F.lit(10.0), (least_mag - critical_mag) * b)).alias("critical_rate"))
