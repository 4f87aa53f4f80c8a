"""Tests for physical plan properties that matter on large, skewed data."""

import re

import pytest

from tunelake.operators.joins import join_dimension
from tunelake.queries.index import QUERIES
from tunelake.recommender.content import ContentModel


@pytest.fixture
def plan(spark, data_dir, capsys):
    def get_formatted_plan(name):
        QUERIES[name](spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.mark.parametrize("name", ["silver_tracks", "genre_search_hits"])
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan(name))


@pytest.mark.parametrize(
    "name", ["dim_tracks", "artist_fetch_plan", "schema_compatibility"]
)
def test_plans_use_only_equi_joins_and_no_python_udfs(plan, name):
    assert not re.search("Cartesian|NestedLoop|Python|InArrow", plan(name))


@pytest.fixture
def session(spark):
    """Return a session with auto-broadcast disabled and skew thresholds low enough for small tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    return session


def test_skew_join_applies_to_deduplicated_dimension(session, capsys):
    fact_df = session.range(0, 40_000, 1, 8).selectExpr(
        "id", "if(id % 20 = 0, string(id), '0') AS key"
    )
    dimension_df = session.range(40_000).selectExpr("string(id) AS key").distinct()

    def uses_skew_join(joined_df):
        assert len(joined_df.collect()) == 40_000
        joined_df.explain()
        return "skew=true" in capsys.readouterr().out

    assert uses_skew_join(join_dimension(fact_df, dimension_df, "key"))
    assert not uses_skew_join(fact_df.join(dimension_df, "key"))


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan("volume_drift")
    assert re.search(r"PushedFilters:.*EqualTo\(run_state,success\)", plan_text)
    assert "output_fields" not in plan_text


@pytest.mark.parametrize(
    "name, most",
    [("model_data_tests", 0), ("gold_quality_kpis", 0), ("fact_audio_features", 2)],
)
def test_plans_avoid_redundant_bronze_scans(plan, name, most):
    assert len(re.findall(r"Location: .*bronze_", plan(name))) <= most
