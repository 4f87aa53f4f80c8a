"""Tests for the gold star schema and the jobs that write it."""

import json

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    NOON,
    artist,
    make_bronze_df,
    with_task_failure,
    make_input_df,
    measures,
    track,
    collect_sorted_tuples,
)
from tunelake.operators.gold import build_gold_models
from tunelake.operators.silver import CLEANERS
from tunelake.plans import gold
from tunelake.plans.serving import serve_track_details
from tunelake.registry import CONTRACTS
from tunelake.sources.tables import read_table, write_table


@pytest.fixture(scope="module")
def silver(spark):
    raw_records = {
        "tracks": [
            track("t1"),
            track("t2"),
            track("t3", "a2", popularity=1 << 40),
            track("t4", "nobody"),
        ],
        "audio_features": [measures("t1"), measures("orphan")],
        "artists": [
            artist("a1", popularity=10),
            artist("a2", popularity=90),
            artist("a3", popularity=100),
        ],
    }
    return {
        name: CLEANERS[name](make_bronze_df(spark, name, records))
        for name, records in raw_records.items()
    }


def test_tables_match_registered_schemas(silver):
    for name, table in (silver | build_gold_models(silver)).items():
        assert table.dtypes == [
            (field.name, field.data_type) for field in CONTRACTS[name].fields
        ]


def test_unknown_artist_popularity_is_imputed_with_median_across_tracks(silver):
    tracks_by_id = {
        row.track_id: row for row in build_gold_models(silver)["dim_tracks"].collect()
    }
    assert (
        tracks_by_id["t4"].primary_genre,
        tracks_by_id["t4"].composite_popularity,
    ) == ("unknown", pytest.approx(0.3 + 0.04))
    assert (
        tracks_by_id["t3"].track_popularity,
        tracks_by_id["t3"].composite_popularity,
    ) == (None, pytest.approx(0.36))


def test_missing_silver_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        gold.silver_to_gold(spark, str(tmp_path), str(tmp_path / "gold"))


def test_gated_build_skips_missing_inputs_and_stops_on_failure(spark, silver, tmp_path):
    source = str(tmp_path / "silver")
    target = tmp_path / "gold"
    assert gold.silver_to_gold_gated(spark, source, str(target)) == []
    duplicated_features = silver["audio_features"].union(silver["audio_features"])
    gold.write_tables(
        spark,
        {"tracks": silver["tracks"], "audio_features": duplicated_features},
        source,
    )
    assert gold.silver_to_gold_gated(spark, source, str(target)) == [
        ("dim_tracks", 4, 0, 0, True),
        ("fact_audio_features", 4, 0, 2, False),
    ]
    assert [version.parent.name for version in target.glob("*/*")] == ["dim_tracks"]


def test_republishing_replaces_catalog_tables(spark, silver, tmp_path):
    with pytest.raises(ValueError, match="Unknown target"):
        gold.publish_models(
            spark, build_gold_models(silver), str(tmp_path), "elsewhere"
        )
    assert not list(tmp_path.iterdir())
    for count in (3, 2):
        models = build_gold_models(silver | {"artists": silver["artists"].limit(count)})
        gold.publish_models(
            spark, models, str(tmp_path / "a folder's name"), "tables", "shop"
        )
        assert spark.sql("SELECT * FROM shop.dim_artists").count() == count


def test_task_failure_during_write_preserves_all_existing_tables(
    spark, silver, tmp_path
):
    models = build_gold_models(silver)
    gold.write_tables(spark, models, str(tmp_path))
    replacements = {
        "dim_tracks": models["dim_tracks"].limit(1),
        "dim_artists": with_task_failure(models["dim_artists"]),
    }
    with pytest.raises(Exception, match="disk full"):
        gold.write_tables(spark, replacements, str(tmp_path))
    assert [
        gold.read_registered_table(spark, str(tmp_path), name).count()
        for name in models
    ] == [4, 3, 1]


def test_reading_uncommitted_table_raises(spark, tmp_path):
    with pytest.raises(Exception, match="disk full"):
        write_table(with_task_failure(spark.range(3)), str(tmp_path))
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path), "id long")


def test_duplicate_tracks_do_not_fan_out_fact_rows(silver):
    silver_with_duplicates = silver | {
        "tracks": silver["tracks"].union(silver["tracks"])
    }
    assert collect_sorted_tuples(
        build_gold_models(silver_with_duplicates)["fact_audio_features"], "track_id"
    ) == [("t1",)]


def test_listening_fact_logs_dropped_row_counts(spark, silver, tmp_path, caplog):
    play = {"user_id": "u", "track_id": "t1", "played_at": NOON, "ms_played": 5}
    history = make_input_df(
        spark,
        "listening_history",
        [play] * 4 + [play | {"track_id": "?"}] * 2 + [play | {"ms_played": -1}],
    )
    with caplog.at_level("INFO", "tunelake"):
        assert (
            gold.build_listening_fact(history, silver["tracks"], str(tmp_path)).count()
            == 1
        )
    assert "1 invalid, 2 unmatched, 3 duplicates" in caplog.text
    assert (
        gold.build_listening_fact(
            history.limit(0), silver["tracks"], str(tmp_path)
        ).count()
        == 0
    )


def test_database_export_overwrites_each_gold_table(
    spark, silver, tmp_path, monkeypatch
):
    writes = []
    monkeypatch.setattr(
        DataFrameWriter,
        "jdbc",
        lambda _, url, table, mode, options: writes.append((table, mode)),
    )
    gold.publish_models(spark, build_gold_models(silver), str(tmp_path))
    gold.export_to_database(spark, str(tmp_path), "jdbc:example")
    assert writes == [
        (f"gold.{name}", "overwrite") for name in build_gold_models(silver)
    ]


def test_contracts_are_published_as_closed_json_schemas(spark, tmp_path):
    gold.publish_schemas(spark, str(tmp_path))
    assert len(list(tmp_path.glob("*/*/1.0.0.json"))) == 6
    json_schema = json.loads((tmp_path / "silver/tracks/1.0.0.json").read_text())
    assert json_schema["required"] == ["track_id", "name", "popularity"]
    assert (
        json_schema["additionalProperties"],
        json_schema["properties"]["popularity"]["maximum"],
    ) == (False, 100)


def test_matched_tracks_are_served_as_nested_json(spark, silver, tmp_path):
    request_rows = [
        {"request_id": i, "endpoint": "tracks", "target_id": track_id}
        for i, track_id in enumerate(["t1", "t2", "T1"])
    ]
    requests = make_input_df(spark, "api_requests", request_rows * 2)
    models = build_gold_models(silver)
    serve_track_details(
        requests, models["dim_tracks"], models["fact_audio_features"], str(tmp_path)
    )
    lines = sorted(
        line
        for file in tmp_path.glob("v00000001/*.json")
        for line in file.read_text().splitlines()
    )
    with_features, without_features = map(json.loads, lines)
    assert with_features["release_date"] == "2020-01-01T00:00:00"
    assert (
        with_features["audio_features"]["tempo"],
        with_features["audio_features"]["valence"],
    ) == (0.25, None)
    assert (
        "track_id" not in with_features["audio_features"]
        and without_features["audio_features"] is None
    )
