"""Plan shape: what Spark plans for the jobs, read from ``explain()``."""

from __future__ import annotations

import contextlib
import io

import pytest
from tracelake.operators import catalog
from tracelake.plans import serving, tables, traces

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")
JOINS_WITHOUT_KEYS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


SQL_JOBS = [serving.strongest_daily_events, serving.alert_search, serving.related_events, serving.compare_waveforms,
            serving.related_station_analysis, serving.process_waveforms, serving.gold_window_stats,
            traces.event_catalog, traces.catalog_search, traces.station_history, traces.rolling_amplitude_zscore,
            traces.normalize_waveforms, traces.regularize_daily, tables.risk_grid, tables.top_product_per_location,
            tables.feed_daily_activity]


@pytest.mark.parametrize("job", SQL_JOBS, ids=lambda j: j.__name__)
def test_sql_jobs_stay_in_the_jvm_and_always_join_on_keys(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES)
    assert not any(node in text for node in JOINS_WITHOUT_KEYS)


def test_event_filters_reach_the_scan(spark, sf0001):
    text = plan_text(serving.strongest_daily_events(spark, sf0001))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert any("GreaterThanOrEqual(mag,2.0)" in p and "LessThanOrEqual(depth,300.0)" in p for p in pushed)
    assert all("waveform_normalized" not in line for line in text.splitlines() if "ReadSchema" in line)


def test_year_bounds_become_scan_filters(spark, sf0001):
    from tracelake.sources.tables import read_table
    text = plan_text(catalog.risk_map(read_table(spark, sf0001, "traces"), start_year=2005, end_year=2010))
    assert any("PushedFilters" in line and "starttime" in line for line in text.splitlines())
    assert all("waveform_samples" not in line for line in text.splitlines() if "ReadSchema" in line)
