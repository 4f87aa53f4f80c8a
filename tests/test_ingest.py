"""Tests for ingestion cycles, the manifest and the end-to-end catalog refresh."""

import json
from pathlib import Path

import pytest

from tests.support import (
    NOON,
    artist,
    make_input_df,
    measures,
    track,
    collect_sorted_tuples,
)
from tunelake.cli import main
from tunelake.operators.ingestion import select_search_genres
from tunelake.plans import ingest
from tunelake.plans.gold import read_registered_table
from tunelake.plans.refresh import LakePaths, refresh_catalog
from tunelake.sources.bronze import parse_batch_records, read_batches
from tunelake.sources.manifest import Manifest


def make_source_pages(spark, *pages):
    defaults = {"user_id": "u", "fetched_at": NOON, "time_range": "short_term"}
    return make_input_df(
        spark,
        "source_pages",
        [defaults | {"page_id": i} | page for i, page in enumerate(pages)],
    )


@pytest.fixture(scope="module")
def pages(spark):
    return make_source_pages(
        spark,
        {
            "endpoint": "top_tracks",
            "tracks": [track("t1", name="listed"), None, track("t2", "never fetched")],
        },
        {
            "endpoint": "followed_artists",
            "artists": [artist("a1"), artist("a1", genres=["jazz", "rock"])],
        },
        {
            "endpoint": "search",
            "genre": "rock",
            "tracks": [track("t1", "a2", name="searched")],
        },
        {"endpoint": "search", "genre": "polka", "tracks": [track("unwanted")]},
        {"endpoint": "artists", "artists": [artist("a2"), artist("unneeded")]},
    )


@pytest.fixture(scope="module")
def responses(spark):
    lookup = {
        "response_id": 1,
        "endpoint": "lookup",
        "href": "https://music.example/track/t1",
    }
    features = {"response_id": 2, "endpoint": "features"} | measures(None)
    common_fields = {"provider_id": "p1", "fetched_at": NOON}
    return make_input_df(
        spark, "provider_responses", [lookup | common_fields, features | common_fields]
    )


def read_landed_records(bronze_dir, dataset):
    files = Path(bronze_dir, dataset).rglob("*.json")
    return sorted(
        (record for file in files for record in json.loads(file.read_text())),
        key=lambda row: str(row["id"]),
    )


class FailingManifest(Manifest):
    def add(self, new_ids):
        raise OSError("stopped")


def test_ingest_cycle_is_idempotent_after_failure_and_success(
    spark, pages, responses, tmp_path
):
    lake = LakePaths.under(str(tmp_path))
    with pytest.raises(OSError, match="stopped"):
        ingest.ingest_cycle(
            pages, responses, FailingManifest(spark, lake.manifest), lake.bronze
        )
    manifest = Manifest(spark, lake.manifest)
    first_run, second_run = (
        ingest.ingest_cycle(pages, responses, manifest, lake.bronze) for _ in range(2)
    )
    assert first_run.counts == {"tracks": 2, "audio_features": 1, "artists": 2}
    assert set(second_run.counts.values()) == {0}
    assert [
        record["name"] for record in read_landed_records(lake.bronze, "tracks")
    ] == ["searched", "Song"]
    assert [
        record["genres"] for record in read_landed_records(lake.bronze, "artists")
    ] == [["rock", "jazz"], ["rock"]]
    assert [
        record_id for (record_id,) in collect_sorted_tuples(manifest.ids(), "id")
    ] == ["a1", "a2", "never fetched", "t1", "t2"]
    assert manifest.last_updated().count() == 2


def test_corrupt_or_uncommitted_manifest_reads_as_empty(spark, tmp_path):
    # Simulate a corrupt Parquet file.
    (tmp_path / "v00000001").mkdir()
    (tmp_path / "v00000001/part.parquet").write_text("not parquet")
    (tmp_path / "v00000001/_SUCCESS").touch()
    (tmp_path / "v00000002").mkdir()
    assert Manifest(spark, str(tmp_path)).ids().collect() == []


@pytest.mark.parametrize(
    "damage", [lambda file: file.write_text("made up for the test"), Path.unlink]
)
def test_partially_corrupt_manifest_reads_as_empty_and_resets_on_next_write(
    spark, tmp_path, caplog, damage
):
    def add_track_id(track_id):
        Manifest(spark, str(tmp_path)).add(
            make_input_df(
                spark, "manifest_ids", [{"dataset": "tracks", "id": track_id}]
            )
        )

    add_track_id("first")
    add_track_id("second")
    for file in tmp_path.glob("v00000001/*.parquet"):
        damage(file)
    assert (
        Manifest(spark, str(tmp_path)).ids().collect() == []
        and "damaged" in caplog.text
    )
    add_track_id("third")
    add_track_id("fourth")
    assert collect_sorted_tuples(Manifest(spark, str(tmp_path)).ids(), "id") == [
        ("fourth",),
        ("third",),
    ]


def test_manifest_read_errors_other_than_corruption_propagate(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/v00000001")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        Manifest(spark, str(tmp_path)).ids()


def test_backfill_is_idempotent(spark, responses, tmp_path):
    manifest_ids = make_input_df(
        spark,
        "manifest_ids",
        [{"dataset": "tracks", "id": track_id} for track_id in ("t1", "unresolved")],
    )
    written_counts = []
    for _ in range(2):
        existing_features = parse_batch_records(
            read_batches(spark, str(tmp_path)), "audio_features"
        )
        written_counts.append(
            ingest.backfill_audio_features(
                manifest_ids, existing_features, responses, str(tmp_path)
            ).count()
        )
    assert written_counts == [1, 0]
    assert [
        record["id"] for record in read_landed_records(tmp_path, "audio_features")
    ] == ["t1"]


def test_explicit_genres_override_derived_genres(pages):
    assert collect_sorted_tuples(
        select_search_genres(pages, ["polka", "ska"]), "rank", "genre"
    ) == [(1, "polka"), (2, "ska")]


def test_personal_lists_are_written_only_to_safe_paths(spark, tmp_path):
    valid_page = {
        "endpoint": "top_tracks",
        "tracks": [track("t", name="歌"), None, track(None)],
    }
    unsafe_pages = [
        valid_page | {"time_range": time_range}
        for time_range in ("../up", "a/b", "", ".x", "x\n")
    ]
    pages = make_source_pages(
        spark,
        valid_page,
        valid_page | {"time_range": None},
        valid_page | {"tracks": [None]},
        *unsafe_pages,
    )
    report = ingest.land_personal_lists(pages, str(tmp_path))
    assert [
        status for _, status in collect_sorted_tuples(report, "page_id", "status")
    ] == ["written"] * 2 + ["rejected"] * 5
    assert len(list(tmp_path.rglob("*.json"))) == 2
    for partition_dir in (
        "user_top_tracks/short_term/2025-04-01",
        "user_top_tracks/2025-04-01",
    ):
        assert [
            record["name"] for record in read_landed_records(tmp_path, partition_dir)
        ] == ["Song", "歌"]


def test_refresh_resumes_from_failed_stage(spark, pages, responses, tmp_path):
    lake = LakePaths.under(str(tmp_path))
    existing_file = Path(lake.bronze, "tracks/zz.json")
    existing_file.parent.mkdir(parents=True)
    existing_file.write_text(json.dumps([track("t1", popularity=101)]))
    failed_run = refresh_catalog(pages, responses, lake, "run")
    assert [row.status for row in failed_run] == ["written"] * 3 + ["failed"] + [
        "not_run"
    ] * 6
    existing_file.write_text(json.dumps([track("t9", popularity=101)]))
    assert main(["silver", "--lake", str(tmp_path)]) == 1

    existing_file.write_text(json.dumps([track("t1", name="already there")]))
    resumed_run = refresh_catalog(pages, responses, lake, "run")
    assert [row.status for row in resumed_run] == ["written"] * 9 + ["passed"]
    assert [row.row_count for row in resumed_run] == [2, 1, 2, 2, 1, 2, 2, 2, 1, 0]
    assert collect_sorted_tuples(
        read_registered_table(spark, lake.gold, "dim_tracks"), "name"
    ) == [("Song",), ("already there",)]
    assert [
        record["id"] for record in read_landed_records(lake.bronze, "user_top_tracks")
    ] == ["t1", "t2"]


def test_refresh_retries_silver_after_missing_dataset_lands(
    spark, pages, responses, tmp_path
):
    lake = LakePaths.under(str(tmp_path))
    incomplete_run = refresh_catalog(pages, responses.limit(0), lake, "run")
    assert [row.status for row in incomplete_run[3:7]] == [
        "written",
        "skipped",
        "written",
        "not_run",
    ]
    Path(lake.bronze, "audio_features").mkdir()
    Path(lake.bronze, "audio_features/late.json").write_text(
        json.dumps([measures("t1")])
    )
    assert [
        row.status for row in refresh_catalog(pages, responses, lake, "run")[3:]
    ] == ["written"] * 6 + ["passed"]
