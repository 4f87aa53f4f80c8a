"""Tests that task sizes stay balanced, even with few shuffle partitions and data skewed towards one track."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id
from tunelake.operators import joins
from tunelake.recommender import content
from tunelake.recommender.features import NUM_FEATURES
from tunelake.session import materialize


@pytest.fixture
def session(spark):
    """Return a session with two shuffle partitions and auto-broadcast disabled to mimic large-table joins."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture
def history(session):
    """Return synthetic plays, each delivered twice, with half of them on track 0."""
    return session.range(0, 8000, 1, 4).selectExpr(
        "string(id % 4000 div 10) AS user_id",
        "if(id % 2 = 0, '0', string(id % 4000 % 211)) AS track_id",
        "timestamp_ntz'2025-04-01' + make_dt_interval(int(id % 10)) AS played_at",
        "'album' AS context_type",
        "id AS ms_played",
        "timestamp_ntz'2025-05-01' AS landed_at",
    )


def make_catalogue(session):
    return session.range(200).selectExpr(
        "string(id) AS track_id",
        "string(id % 3) AS primary_genre",
        f"transform(sequence(1, {NUM_FEATURES}), i -> sin(i * id)) AS vector",
    )


def make_content_model(session):
    return content.ContentModel(
        None, make_catalogue(session).select("track_id", "vector")
    )


def reduce_task_sizes(monkeypatch, task_rows=300):
    monkeypatch.setattr(joins, "TASK_ROWS", task_rows)
    monkeypatch.setattr(joins, "LANE_ROWS", 50)


def max_partition_rows(df):
    return max(count for _, count in df.groupBy(spark_partition_id()).count().collect())


def explain_stages(monkeypatch, module):
    monkeypatch.setattr(
        module, "materialize", lambda df: df.explain() or materialize(df)
    )


def test_taste_vectors_broadcast_neither_vectors_nor_requests(spark, capsys):
    requests_df = spark.range(5).selectExpr(
        "id AS request_id", "10 AS n", "array('1', '1', 'unknown') AS seeds"
    )
    taste_vectors_df = content.compute_taste_vectors(
        requests_df, make_content_model(spark)
    )
    assert [row.known_seeds for row in taste_vectors_df.collect()] == [2] * 5
    taste_vectors_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
