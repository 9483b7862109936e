"""Earthquakes rather than records.

Windows of one earthquake are joined, traces are labelled with the catalogued earthquake that they
recorded, and feed events are told apart from their aftershocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelake.functions.scoring import EARTH_RADIUS_KM, haversine_km
from tracelake.session import checkpoint_root

GAP_SECONDS = 600
YEAR_SECONDS = 365.25 * 86400
CLOSE = -5.0                   # log10 of the distance in space, time and magnitude below which an event is an aftershock
FASTEST_KM_S, SLOWEST_KM_S = 8.0, 3.0
SENT_PARENTS = 200_000         # possible parents that a task holds at once (six megabytes)
PARENT_BLOCK = 2048


def associate_earthquakes(gold: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Join the windows of one depth that follow each other by at most ``gap_seconds`` into one earthquake each.

    Windows start every ten minutes, so the distinct starts of a depth, which alone are put in order, are
    bounded by the time covered, even for the many windows of unknown depth.
    """
    ordered = Window.partitionBy("depth").orderBy("window_start")
    before = F.unix_micros("window_start") - F.lag(F.unix_micros("window_start")).over(ordered)
    starts = gold.select("depth", "window_start").distinct().withColumn("new", F.coalesce(before > gap_seconds * 1_000_000, F.lit(True)).cast("int"))
    starts = starts.select(F.col("depth").alias("d"), F.col("window_start").alias("w"), F.sum("new").over(Window.partitionBy("depth").orderBy("window_start")).alias("quake"))
    rows = gold.join(starts, F.col("depth").eqNullSafe(F.col("d")) & F.col("window_start").eqNullSafe(F.col("w")))
    first = F.min(F.struct("start_time_utc", "station", "lat", "lon"))
    return rows.groupBy("depth", "quake").agg(
        F.min("window_start").alias("window_start"), F.max("window_end").alias("window_end"), F.count(F.lit(1)).alias("n_windows"),
        F.countDistinct("station").alias("n_stations"), F.median(F.when(F.col("mag") > 0, F.col("mag"))).alias("mag"), first.alias("f"),
    ).select("depth", "window_start", "window_end", "n_windows", "n_stations", "mag", F.col("f.start_time_utc").alias("first_arrival"),
             F.col("f.station").alias("first_station"), F.col("f.lat").alias("first_lat"), F.col("f.lon").alias("first_lon"))


ASSOCIATE_EARTHQUAKES_SQL = """
WITH o AS (SELECT *, window_start - lag(window_start) OVER (PARTITION BY depth ORDER BY window_start) AS gap FROM feature_windows),
q AS (SELECT *, sum(CASE WHEN gap IS NULL OR gap > INTERVAL 600 SECONDS THEN 1 ELSE 0 END)
               OVER (PARTITION BY depth ORDER BY window_start RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS quake FROM o),
f AS (SELECT *, row_number() OVER (PARTITION BY depth, quake ORDER BY start_time_utc, station, lat, lon) AS place FROM q)
SELECT depth, min(window_start) AS window_start, max(window_end) AS window_end, count(*) AS n_windows,
       count(DISTINCT station) AS n_stations, median(mag) FILTER (WHERE mag > 0) AS mag, min(start_time_utc) AS first_arrival,
       any_value(station) FILTER (WHERE place = 1) AS first_station, any_value(lat) FILTER (WHERE place = 1) AS first_lat,
       any_value(lon) FILTER (WHERE place = 1) AS first_lon
FROM f GROUP BY depth, quake
"""


def strong_earthquakes(events: DataFrame, min_mag: float = 4.0) -> DataFrame:
    """Located earthquakes of an event table with at least the given magnitude."""
    return events.where((F.col("event_type") == "earthquake") & (F.col("mag") >= min_mag)).dropna(subset=["longitude", "latitude", "time"])


class Parents:
    """Possible parents in order of time, in blocks whose largest magnitude and place in time bound the distance."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("at", "ascending"), ("id", "ascending")])
        self.ids = rows["id"].to_pylist()
        self.at, self.mag, lat, lon = (rows[c].to_numpy().astype(float) for c in ("at", "mag", "latitude", "longitude"))
        self.lat, self.lon = np.radians(lat), np.radians(lon)
        self.most = np.maximum.reduceat(self.mag, np.arange(0, len(self.at), PARENT_BLOCK)) if len(self.at) else self.mag

    def nearest(self, at: float, lat: float, lon: float) -> tuple[float, str] | None:
        """(log10 of the distance, id) of the nearest earlier event; of equal ones, the lower id."""
        end, best = int(np.searchsorted(self.at, at)), None
        lat, lon = np.radians(lat), np.radians(lon)
        for block in range((end - 1) // PARENT_BLOCK, -1, -1) if end else ():
            part = slice(block * PARENT_BLOCK, min(end, (block + 1) * PARENT_BLOCK))
            years = (at - self.at[part]) / (1e6 * YEAR_SECONDS)
            # At one kilometre, the least distance that counts, not even the strongest event of the block is nearer.
            if best and np.log10(years[-1]) - self.most[block] > best[0]:
                continue
            half = np.sin((self.lat[part] - lat) / 2) ** 2 + np.cos(lat) * np.cos(self.lat[part]) * np.sin((self.lon[part] - lon) / 2) ** 2
            half = np.clip(half, 0, 1)
            km = np.maximum(1.0, 2 * EARTH_RADIUS_KM * np.arctan2(np.sqrt(half), np.sqrt(1 - half)))
            eta = np.log10(years) + 1.6 * np.log10(km) - self.mag[part]
            low = eta.min()
            found = (float(low), min(self.ids[part.start + k] for k in np.flatnonzero(eta == low)))
            best = min(best, found) if best else found
        return best


def nearest_parents(events: DataFrame, sent: int = SENT_PARENTS) -> DataFrame:
    """(id, parent_id, log_eta): for every event, the earlier one that is nearest in space, time and magnitude.

    Every event is compared with all earlier ones, of which tasks hold ``sent`` at a time, newest first;
    blocks of them that are too long ago or too weak to be nearest are passed over.
    """
    spark = events.sparkSession
    checkpoint_root(spark)
    rows = events.select("id", F.unix_micros("time").alias("at"), "latitude", "longitude", "mag").checkpoint()
    slices = max(1, -(-rows.count() // sent))
    bounds = [None, *(rows.approxQuantile("at", [k / slices for k in range(1, slices)], 0.1 / slices) if slices > 1 else []), None]
    found = None
    for low, high in zip(bounds, bounds[1:]):
        part = rows.where((F.lit(True) if low is None else F.col("at") >= low) & (F.lit(True) if high is None else F.col("at") < high))
        shared = spark.sparkContext.broadcast(part.toArrow())

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            parents = Parents(shared.value)
            for batch in batches:
                best = [parents.nearest(*values) for values in zip(*(batch.column(c).to_pylist() for c in ("at", "latitude", "longitude")))]
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([b and b[0] for b in best], pa.float64()), pa.array([b and b[1] for b in best], pa.string())],
                                                 ["id", "log_eta", "parent_id"])

        each = rows.repartition(max(8, spark.sparkContext.defaultParallelism)).mapInArrow(run, "id string, log_eta double, parent_id string")
        found = each if found is None else found.unionByName(each)
    best = F.min(F.when(F.col("parent_id").isNotNull(), F.struct("log_eta", "parent_id"))).alias("best")
    return found.groupBy("id").agg(best).select("id", "best.parent_id", "best.log_eta")


def decluster(events: DataFrame) -> DataFrame:
    """Tell independent earthquakes from aftershocks: ``events`` of an event table, each with its parent and cluster.

    An event belongs to the cluster of its nearest parent if that is closer than ``CLOSE``.  Clusters are
    found by following all parents at once, twice as far in each round.
    """
    linked = events.select("id", "time", "mag").join(nearest_parents(events), "id").checkpoint()
    top = linked.select("id", F.when(F.col("log_eta") < CLOSE, F.col("parent_id")).otherwise(F.col("id")).alias("root")).checkpoint()
    while True:
        above = top.select(F.col("id").alias("root"), F.col("root").alias("next"))
        moved = top.join(above, "root").select("id", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")).checkpoint()
        top = moved.select("id", "root")
        if moved.where("moved").isEmpty():
            break
    member = linked.join(top, "id")
    strongest = F.min(F.struct((-F.col("mag")).alias("m"), "time", "id"))["id"]
    clusters = member.groupBy("root").agg(F.count(F.lit(1)).alias("cluster_size"), strongest.alias("main"))
    return member.join(clusters, "root").select("id", "time", "mag", "parent_id", "log_eta", F.col("root").alias("cluster_id"), "cluster_size",
                                                (F.col("id") == F.col("main")).alias("is_mainshock"))


def label_traces(traces: DataFrame, quakes: DataFrame) -> DataFrame:
    """Every trace with the earthquake whose waves it recorded: the strongest, then the nearest, then the lower id.

    Waves travel at 3 to 8 km/s, so even from the other side of the earth they arrive within two hours.
    Earthquakes are looked up by two-hour spans of time, on narrow rows, and only matches return to the
    traces.  Repeated traces are labelled one by one; those without a position match nothing.
    """
    checkpoint_root(traces.sparkSession)
    span = int(math.pi * EARTH_RADIUS_KM / SLOWEST_KM_S) + 1
    rows = traces.select("network", "station", "starttime", "endtime", "mag", "lat", "lon").withColumn("row", F.monotonically_increasing_id()).checkpoint()
    second = lambda c: F.unix_micros(c) / 1_000_000
    spans = F.sequence(F.floor((second("starttime") - span) / span), F.floor(F.greatest(second("starttime"), second("endtime")) / span))
    known = rows.where("lat != 0 OR lon != 0").select("row", "starttime", "endtime", "lat", "lon", F.explode(spans).alias("span"))
    quakes = quakes.select("id", "time", F.col("mag").alias("quake_mag"), "latitude", "longitude", F.floor(second("time") / span).alias("span"))
    found = known.join(quakes, "span").withColumn("km", haversine_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon")))
    delay = lambda c: second(c) - second("time")
    found = found.where((delay("starttime") <= F.col("km") / SLOWEST_KM_S) & (delay("endtime") >= F.col("km") / FASTEST_KM_S))
    best = found.groupBy("row").agg(F.min(F.struct((-F.col("quake_mag")).alias("weakness"), "km", "id", "time")).alias("q"))
    return rows.join(best, "row", "left").select("network", "station", "starttime", "mag", F.col("q.id").alias("quake_id"), (-F.col("q.weakness")).alias("quake_mag"),
                                                 F.col("q.km").alias("distance_km"), (second("starttime") - second("q.time")).alias("delay"))


LABEL_TRACES_SQL = """
WITH e AS (SELECT id, arg_max(properties, (properties.updated, fetched_at)) AS p, arg_max(geometry, (properties.updated, fetched_at)) AS g
           FROM feed_features GROUP BY id),
q AS (SELECT id, p.time / 1000.0 AS s, p.mag AS m, radians(g.coordinates[2]) AS la, radians(g.coordinates[1]) AS lo FROM e
      WHERE p.type = 'earthquake' AND p.mag >= 4 AND g.coordinates[1] IS NOT NULL AND g.coordinates[2] IS NOT NULL),
t AS (SELECT *, row_number() OVER () AS r, epoch_us(starttime) / 1e6 AS a, epoch_us(endtime) / 1e6 AS b FROM traces),
h AS (SELECT r, q.*, a - s AS delay, b - s AS last,
        sin((la - radians(lat)) / 2) ** 2 + cos(la) * cos(radians(lat)) * sin((lo - radians(lon)) / 2) ** 2 AS half
      FROM t JOIN q ON b >= s AND a <= s + 7000 WHERE lat <> 0 OR lon <> 0),
d AS (SELECT *, 12742 * atan2(sqrt(least(half, 1)), sqrt(1 - least(half, 1))) AS km FROM h),
f AS (SELECT *, row_number() OVER (PARTITION BY r ORDER BY m DESC, km, id) AS place FROM d WHERE delay <= km / 3 AND last >= km / 8)
SELECT network, station, starttime, mag, id AS quake_id, m AS quake_mag, km AS distance_km, delay
FROM t LEFT JOIN f ON t.r = f.r AND place = 1
"""
