"""Cleaning rules and the jobs that store silver tables."""

import json
from datetime import date, datetime, timedelta

import pytest

from tests.support import (
    NOON,
    artist,
    make_bronze_df,
    with_task_failure,
    measures,
    track,
    collect_sorted_tuples,
)
from tunelake.operators import silver
from tunelake.plans import silver as silver_jobs
from tunelake.plans.gold import read_registered_table
from tunelake.plans.silver import (
    bronze_to_silver,
    load_daily,
    report_incomplete_features,
    upsert_tracks,
)
from tunelake.sources.tables import read_table


def test_the_first_usable_record_wins(spark):
    raw = [
        track("t", name="later file", file_path="b.json"),
        track("t", name=None),
        track("t", name=""),
        track("t", name="later position"),
        track("T", artists=[None, {"id": "second"}], album=None),
        track("u", artists=[{"id": "", "name": "No id"}]),
        track(""),
        {},
    ]
    cleaned = silver.clean_tracks(make_bronze_df(spark, "tracks", raw))
    assert collect_sorted_tuples(cleaned, "track_id", "name", "primary_artist_id") == [
        ("T", "Song", None),
        ("t", "", "a1"),
        ("u", "Song", None),
    ]


def test_release_dates(spark):
    good = {
        "1985": (1985, 1, 1),
        "1985-06": (1985, 6, 1),
        "2024-02-29": (2024, 2, 29),
        "0001": (1, 1, 1),
    }
    bad = [
        "0000",
        "0000-01-01",
        "2023-02-30",
        "2023-13",
        "1985-6",
        " 1985",
        "1985\n",
        "19850",
        "2020-01-01T00",
        "",
    ]
    raw = [track(f"id {text}", album={"release_date": text}) for text in [*good, *bad]]
    found = dict(
        collect_sorted_tuples(
            silver.clean_tracks(make_bronze_df(spark, "tracks", raw)),
            "track_id",
            "release_date",
        )
    )
    assert found == {
        f"id {text}": datetime(*good[text]) if text in good else None
        for text in [*good, *bad]
    }


def test_measures_are_scaled_and_nulls_stay(spark):
    complete = measures(
        "t",
        energy=1.5,
        key=11.0,
        loudness=-75.0,
        valence=float("nan"),
        liveness=float("inf"),
        mode=-1,
    )
    raw = make_bronze_df(
        spark, "audio_features", [measures("t", tempo=float("nan")), complete, {}]
    )
    columns = (
        "tempo",
        "energy",
        "key",
        "loudness",
        "valence",
        "speechiness",
        "liveness",
        "mode",
    )
    assert collect_sorted_tuples(silver.clean_audio_features(raw), *columns) == [
        (0.25, 1.0, 1.0, 0.0, None, None, 1.0, -1)
    ]
    assert report_incomplete_features(raw) == 1


def test_category_order_decides_the_genre(spark):
    tags = {
        "electronic": ["Synth-Pop"],
        "folk": ["folk rock"],
        "jazz": ["pop", None, "JAZZ"],
        "other": ["hip", "hop"],
    }
    cleaned = silver.clean_artists(
        make_bronze_df(
            spark, "artists", [artist(name, genres=tags[name]) for name in tags]
        )
    )
    assert collect_sorted_tuples(cleaned, "artist_id", "primary_genre") == [
        (name, name) for name in tags
    ]


def write_bronze_file(folder, path, records):
    (folder / path).parent.mkdir(parents=True, exist_ok=True)
    (folder / path).write_text(json.dumps(records))


def test_a_failing_dataset_keeps_its_table_and_ends_the_run(spark, tmp_path):
    raw = tmp_path / "bronze"
    stored = str(tmp_path / "silver")
    write_bronze_file(
        raw, "tracks/1.json", [track("t1"), None, track("t1", popularity=999)]
    )
    write_bronze_file(raw, "artists/1.json", [artist("a1", unknown_field=1)])
    assert bronze_to_silver(spark, str(raw), stored) == [
        ("tracks", "written", 3, 1, 0),
        ("audio_features", "skipped", 0, 0, 0),
        ("artists", "written", 1, 1, 0),
    ]
    write_bronze_file(raw, "tracks/2.json", [track("t2", popularity=999)])
    assert bronze_to_silver(spark, str(raw), stored) == [
        ("tracks", "failed", 4, 2, 1),
        ("audio_features", "not_run", None, None, None),
        ("artists", "not_run", None, None, None),
    ]
    assert collect_sorted_tuples(
        read_registered_table(spark, stored, "tracks"), "track_id"
    ) == [("t1",)]


def inject_write_failures(folder, writer, monkeypatch):
    """Make a task fail inside the write of any silver table in a folder."""
    write = getattr(silver_jobs, writer)
    monkeypatch.setattr(
        silver_jobs,
        writer,
        lambda rows, path: write(
            with_task_failure(rows) if path.startswith(folder) else rows, path
        ),
    )


def test_a_backfill_replaces_only_its_dates(spark, tmp_path):
    def three_days(name):
        return make_bronze_df(
            spark,
            "tracks",
            [track("t", name=name, landed_at=NOON + timedelta(i)) for i in range(3)],
        )

    load_daily(three_days("old"), "tracks", str(tmp_path), last=date(2025, 4, 2))
    for _ in range(2):
        stored = load_daily(
            three_days("new"), "tracks", str(tmp_path), first=date(2025, 4, 2)
        )
    assert [
        name for _, name in collect_sorted_tuples(stored, "logical_date", "name")
    ] == ["old", "new", "new"]
    emptied = load_daily(
        three_days(None),
        "tracks",
        str(tmp_path),
        first=date(2025, 4, 2),
        last=date(2025, 4, 2),
    )
    assert collect_sorted_tuples(emptied, "logical_date", "name") == [
        (date(2025, 4, 1), "old"),
        (date(2025, 4, 3), "new"),
    ]


def test_files_count_by_path_and_a_failed_write_keeps_the_stored_table(
    spark, tmp_path, monkeypatch
):
    raw = tmp_path / "bronze"
    stored = str(tmp_path / "silver")
    write_bronze_file(
        raw,
        f"tracks/2025-03-01/cycle_20250301T000000Z_{'0' * 32}.json",
        [track("t", name="earlier path")],
    )
    write_bronze_file(raw, "tracks/2025-04-30/x.json", [track("t", name="later path")])
    bronze_to_silver(spark, str(raw), stored)
    inject_write_failures(stored, "draft_table", monkeypatch)
    with pytest.raises(Exception, match="disk full"):
        bronze_to_silver(spark, str(raw), stored)
    assert collect_sorted_tuples(
        read_registered_table(spark, stored, "tracks"), "name"
    ) == [("earlier path",)]


def test_an_upsert_replaces_whole_rows_and_survives_a_failed_write(
    spark, tmp_path, monkeypatch
):
    def cleaned(*records):
        return silver.clean_tracks(make_bronze_df(spark, "tracks", list(records)))

    upsert_tracks(cleaned(track("kept"), track("replaced")), str(tmp_path))
    delivery = cleaned(track("replaced", popularity=None), track("inserted"))
    with monkeypatch.context() as patched, pytest.raises(Exception, match="disk full"):
        inject_write_failures(str(tmp_path), "write_table", patched)
        upsert_tracks(delivery, str(tmp_path))
    assert read_table(spark, str(tmp_path), "track_id string").count() == 2
    assert collect_sorted_tuples(
        upsert_tracks(delivery, str(tmp_path)), "track_id", "change_type", "popularity"
    ) == [
        ("inserted", "inserted", 50),
        ("kept", "kept", 50),
        ("replaced", "replaced", None),
    ]
