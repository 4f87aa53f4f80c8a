"""Tests that approximate quantiles stay within their error bounds."""

import numpy as np
import pytest

from tunelake.queries.sql import load_statement

QUERIES_USED = ("api_latency_percentiles", "feature_quantiles_approx")


def assert_quantile(estimate, values, quantile, rank_error):
    assert estimate in values
    assert np.mean(np.array(values) < estimate) <= quantile + rank_error
    assert np.mean(np.array(values) <= estimate) >= quantile - rank_error


def test_latency_percentiles(result, duck):
    groups = duck.sql(
        """SELECT endpoint, requested_at::DATE, list(latency_ms) FROM (SELECT DISTINCT * FROM api_requests)
        WHERE latency_ms >= 0 AND NOT isnan(latency_ms) GROUP BY ALL"""
    ).fetchall()
    actual = {
        (row["endpoint"], row["request_date"]): row
        for row in result("api_latency_percentiles")
    }
    assert len(actual) == len(groups)
    for endpoint, day, values in groups:
        row = actual[endpoint, day]
        assert (row["requests"], row["slow_requests"]) == (
            len(values),
            sum(value >= 500 for value in values),
        )
        assert_quantile(row["p50_ms"], values, 0.5, 0.005)
        assert_quantile(row["p95_ms"], values, 0.95, 0.005)
        assert row["meets_target"] == (row["p95_ms"] < 500)


def test_feature_quartiles(result, duck):
    groups = duck.sql(
        f"""SELECT primary_genre, feature, list(reading)
        FROM ({load_statement("feature_readings")}) JOIN ({load_statement("dim_tracks")}) USING (track_id) GROUP BY ALL"""
    ).fetchall()
    actual = {
        (row["primary_genre"], row["feature"]): row
        for row in result("feature_quantiles_approx")
    }
    assert len(actual) == len(groups)
    for genre, feature, values in groups:
        row = actual[genre, feature]
        assert (row["tracks"], row["lowest"], row["highest"]) == (
            len(values),
            min(values),
            max(values),
        )
        for percentile in (25, 50, 75):
            assert_quantile(row[f"p{percentile}"], values, percentile / 100, 0.01)
