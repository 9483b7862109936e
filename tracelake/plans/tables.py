"""Jobs over the risk-zone, shop and external catalogue tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tracelake.operators import earthquakes, risk, shop
from tracelake.sources import catalogs
from tracelake.sources.tables import read_table

_log = logging.getLogger(__name__)


def _scored(spark, data_dir):
    return risk.score_risk_zones(read_table(spark, data_dir, "risk_zones"))


def score_risk_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk score, predicted magnitude and level of every zone."""
    return _scored(spark, data_dir)


def risk_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 105-cell world grid with the risk of a nearby zone."""
    return risk.risk_grid(_scored(spark, data_dir))


def risk_zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone counts per level and the highest predicted magnitude."""
    return risk.risk_zone_summary(_scored(spark, data_dir))


def top_risk_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten strongest high-risk zones."""
    return risk.top_risk_zones(_scored(spark, data_dir), 10)


def top_product_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-selling products per buyer location, ties kept."""
    return shop.top_product_per_location(read_table(spark, data_dir, "purchases"),
                                         read_table(spark, data_dir, "buyers"),
                                         read_table(spark, data_dir, "products"))


def newest_products_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """First page of products, newest first."""
    return shop.newest_products_page(read_table(spark, data_dir, "products"), 1, 10)


def newest_buyers_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second page of buyers, newest first."""
    return shop.newest_buyers_page(read_table(spark, data_dir, "buyers"), 2, 10)


def clean_external_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed external catalogue rows with unparsable values flagged; logs the unparsable counts."""
    cleaned = catalogs.clean_external_catalog(read_table(spark, data_dir, "quake_catalog"))
    report = catalogs.catalog_quality(cleaned).first()
    _log.info("external catalogue: %d rows, %d unparsable magnitudes, %d unparsable times",
              report["rows"], report["unparsable_mag"], report["unparsable_time"])
    return cleaned


def external_catalog_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page 3 (25 rows) of catalogue rows with magnitude >= 4 and depth <= 70."""
    return catalogs.external_catalog_page(read_table(spark, data_dir, "quake_catalog"), page_number=3, limit=25,
                                          min_mag=4.0, max_depth=70.0)


def _feed(spark, data_dir):
    return read_table(spark, data_dir, "feed_features")


def flatten_feed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed feed events of magnitude 4 or more."""
    return catalogs.flatten_feed_events(_feed(spark, data_dir), 4.0)


def feed_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily count of distinct M4+ feed events, 2000-2018, zeros included."""
    return catalogs.feed_daily_activity(_feed(spark, data_dir))


def count_series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, daily mean and day count of the daily feed event counts."""
    return catalogs.count_series_summary(catalogs.feed_daily_activity(_feed(spark, data_dir)))


def feed_daily_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct feed ids and exact rows per day."""
    return catalogs.feed_daily_distinct_approx(_feed(spark, data_dir))


def feed_event_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every revision of every feed event in update order, with its magnitude change."""
    return catalogs.feed_event_revisions(_feed(spark, data_dir))


def recurrence_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed earthquake hazard of every region with events in the feed."""
    return risk.recurrence_by_region(catalogs.upsert_feed_events(read_table(spark, data_dir, "feed_features")))


def decluster_feed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every strong earthquake of the feed with its likeliest parent and its cluster of aftershocks."""
    events = catalogs.upsert_feed_events(read_table(spark, data_dir, "feed_features"))
    return earthquakes.decluster(earthquakes.strong_earthquakes(events))
