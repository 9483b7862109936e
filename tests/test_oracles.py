"""Each job against its reference SQL, run by DuckDB over the same tables (sf0.01 and odd rows)."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same_rows, duck
from tracelake.operators import catalog, related
from tracelake.plans import serving, tables, traces

FOLDERS = ["sf0.01", "odd"]


# Time axes are rounded to 4 decimals; at values whose decimal text sits on a
# half (e.g. 39.94575) engines may round either way, so allow one unit there.
ROUNDED_ARRAYS = {
    "process_waveforms": (serving.process_waveforms, related.PROCESS_WAVEFORMS_SQL),
    "compare_waveforms": (serving.compare_waveforms, related.COMPARE_WAVEFORMS_SQL),
}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ROUNDED_ARRAYS))
def test_waveform_jobs_match_reference_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    job, sql = ROUNDED_ARRAYS[name]
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql, abs_tol=1.0001e-4)


def test_risk_map_filters_act_before_grouping(spark, sf001):
    from tracelake.sources.tables import read_table
    got = catalog.risk_map(read_table(spark, sf001, "traces"), min_lat=0.0, max_lat=40.0, min_lon=100.0,
                           max_lon=150.0, start_year=2003, end_year=2012, min_intensity=1000.0)
    sql = """
    WITH s AS (
      SELECT lat, lon, max(max_amplitude) AS max_amplitude, count(DISTINCT station)::BIGINT AS station_count
      FROM traces
      WHERE lat BETWEEN 0 AND 40 AND lon BETWEEN 100 AND 150 AND year(starttime) BETWEEN 2003 AND 2012
      GROUP BY lat, lon HAVING max(max_amplitude) >= 1000)
    SELECT lat, lon, max_amplitude, station_count,
           (row_number() OVER (ORDER BY max_amplitude DESC, lat, lon))::INTEGER AS rank
    FROM s
    """
    assert_same_rows(got, duck(sf001), sql)


def test_window_stats_with_a_limit_is_the_top_of_the_full_list(spark, sf001):
    from tracelake.sources.tables import read_table
    gold = read_table(spark, sf001, "feature_windows")
    full = catalog.gold_window_stats(gold, min_depth=None, max_depth=None, min_amplitude=None,
                                     min_peaks=None).orderBy("position").collect()
    top = catalog.gold_window_stats(gold, min_depth=None, max_depth=None, min_amplitude=None, min_peaks=None,
                                    limit=7).orderBy("position").collect()
    assert top == full[:7] and [r["position"] for r in full] == list(range(1, len(full) + 1))


def test_catalog_page_with_position_bounds(spark, sf001):
    from tracelake.sources.tables import read_table
    traces_df = read_table(spark, sf001, "traces")
    got = catalog.catalog_page(traces_df, page_number=1, limit=5, min_lat=10.0, max_lon=140.0, min_mag=2.0)
    sql = """
    WITH c AS (
      SELECT md5(printf('%.6f|%.6f', lat, lon)) AS event_id, min(starttime) AS time, lat AS latitude,
             lon AS longitude, max(depth) AS depth, max(mag) AS mag, max(max_amplitude) AS peak_amplitude
      FROM traces GROUP BY lat, lon),
    m AS (SELECT * FROM c WHERE mag >= 2.0 AND latitude >= 10.0 AND longitude <= 140.0),
    r AS (SELECT *, row_number() OVER (ORDER BY time DESC, event_id) AS position FROM m)
    SELECT position::INTEGER AS position, event_id, time, latitude, longitude, depth, mag, peak_amplitude,
           (SELECT count(*) FROM m)::BIGINT AS total, ceil((SELECT count(*) FROM m) / 5.0)::BIGINT AS total_pages
    FROM r WHERE position <= 5
    """
    assert_same_rows(got, duck(sf001), sql)
    assert catalog.catalog_page(traces_df, page_number=1, limit=0).count() == 0
