"""Scores, bands and display labels as native Column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def danger_level(mag: Column) -> Column:
    """'critical' from magnitude 6, 'high' from 4, otherwise 'low'."""
    return F.when(mag >= 6, "critical").when(mag >= 4, "high").otherwise("low")


def response_tier(mag: Column) -> Column:
    """Response tier 3, 2, 1 on the danger-level cuts."""
    return F.when(mag >= 6, 3).when(mag >= 4, 2).otherwise(1)


def mercalli(mag: Column) -> Column:
    """Mercalli grade from magnitude: cuts 8, 7, 6, 5, 4, 3 give XII, X, VIII, VI, IV, II; else I."""
    return (F.when(mag >= 8, "XII").when(mag >= 7, "X").when(mag >= 6, "VIII")
            .when(mag >= 5, "VI").when(mag >= 4, "IV").when(mag >= 3, "II").otherwise("I"))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance, radius 6371 km, 2R*atan2(sqrt(a), sqrt(1-a))."""
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = (F.sin(dlat / 2) * F.sin(dlat / 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.sin(dlon / 2) * F.sin(dlon / 2))
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(2 * EARTH_RADIUS_KM) * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def amplitude_ratio(mean: Column, std: Column) -> Column:
    """|mean| / std when std > 0, else NULL."""
    return F.when(std > 0, F.abs(mean) / std)


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(math.inf))


def ratio_band(ratio: Column) -> Column:
    """'high' above 10, 'medium' above 5, else 'low'; NULL when not finite."""
    return F.when(~_finite(ratio), F.lit(None).cast("string")).when(ratio > 10, "high") \
        .when(ratio > 5, "medium").otherwise("low")


def amplitude_text(value: Column) -> Column:
    """Amplitude (metres) shown in nm or µm, or 'N/A' when NULL or not finite."""
    um = value * F.lit(1e6)
    return (F.when(~_finite(value), F.lit("N/A"))
            .when(um < 0.001, F.concat(F.format_string("%.2f", F.round(um * 1000, 2)), F.lit(" nm")))
            .when(um < 1, F.concat(F.format_string("%.4f", F.round(um, 4)), F.lit(" µm")))
            .otherwise(F.concat(F.format_string("%.3f", F.round(um, 3)), F.lit(" µm"))))


def risk_score(features: Column) -> Column:
    """0.4 activity + 0.3 proximity + 0.2 frequency + 0.1 energy; NULL if any part is."""
    return (F.lit(0.4) * features["activity"] + F.lit(0.3) * features["proximity"]
            + F.lit(0.2) * features["frequency"] + F.lit(0.1) * features["energy"])


def risk_level(score: Column) -> Column:
    """'low' below 0.33, 'medium' below 0.66, otherwise 'high'; NULL stays NULL."""
    return F.when(score.isNull(), F.lit(None).cast("string")).when(score < 0.33, "low") \
        .when(score < 0.66, "medium").otherwise("high")


def predicted_magnitude(score: Column) -> Column:
    """Magnitude implied by a risk score: round(4 + 4*score, 2)."""
    return F.round(F.lit(4.0) + F.lit(4.0) * score, 2)


def risk_percent(prediction: Column) -> tuple[Column, Column]:
    """(magnitude, risk_pct) from a predicted magnitude.

    magnitude = max(0, round(p, 2)); risk_pct = round(min(magnitude/9*100, 100), 2).
    """
    magnitude = F.greatest(F.lit(0.0), F.round(prediction, 2))
    pct = F.round(F.least(magnitude / 9.0 * 100.0, F.lit(100.0)), 2)
    return magnitude, pct


def risk_label(pct: Column) -> Column:
    """'high' from 70 %, 'moderate' from 40 %, otherwise 'low'."""
    return F.when(pct >= 70, "high").when(pct >= 40, "moderate").otherwise("low")


def site_event_id(lat: Column, lon: Column) -> Column:
    """Hex MD5 of 'lat|lon' with 6 decimals each: a stable id per site."""
    return F.md5(F.format_string("%.6f|%.6f", lat, lon))
