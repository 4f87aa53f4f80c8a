"""Tests that streaming jobs are idempotent across restarts and replayed batches."""

from datetime import timedelta

from tests.support import NOON, make_input_df, measures, track, collect_sorted_tuples
from tunelake.queries.models import train_and_save
from tunelake.session import create_small_df
from tunelake.sources.change_log import ChangeLog
from tunelake.streaming import jobs
from tunelake.streaming.feeds import read_file_stream


def run_with_crashes(spark, tmp_path, table, build_job, *batches):
    """Restart the job for each input batch, deleting its last commit so the next run replays that batch."""
    input_dir = str(tmp_path / "inbox")
    job_dir = tmp_path / "job"
    for rows in batches:
        make_input_df(spark, table, rows).coalesce(1).write.parquet(
            input_dir, mode="append"
        )
        output_df = build_job(
            read_file_stream(spark, input_dir, table), str(job_dir)
        ).catch_up()
        commits_dir = job_dir / "progress/commits"
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)
    return output_df


def test_late_track_record_with_earlier_path_replaces_stored_record(spark, tmp_path):
    def make_record(track_id, path):
        """Build a record whose landing week depends on its path, so a track's records span different weeks."""
        return track(
            track_id,
            name=path,
            file_path=path,
            pos=0,
            landed_at=NOON + timedelta(weeks=ord(path)),
        )

    batches = [make_record("t1", "d"), make_record("t2", "b")], [
        make_record("t1", "a"),
        make_record("t2", "c"),
        make_record("t3", "c"),
    ]
    output_df = run_with_crashes(
        spark, tmp_path, "bronze_tracks", jobs.silver_tracks, *batches
    )
    assert collect_sorted_tuples(output_df, "track_id", "name") == [
        ("t1", "a"),
        ("t2", "b"),
        ("t3", "c"),
    ]


def make_play(played_day, ms_played, landed_day):
    timestamps = {
        "played_at": NOON + timedelta(played_day),
        "landed_at": NOON + timedelta(landed_day),
    }
    return {"user_id": "u", "track_id": "t", "ms_played": ms_played} | timestamps


def test_play_corrections_apply_regardless_of_arrival_order(spark, tmp_path):
    tracks_df = create_small_df(
        spark,
        [("t", "a", "pop")],
        "track_id string, primary_artist_id string, primary_genre string",
    )

    def build_job(stream_df, job_dir):
        return jobs.listening_facts(stream_df, tracks_df, job_dir)

    batches = [make_play(0, 1, 5), make_play(1, 2, 1), make_play(2, 3, 2)], [
        make_play(0, 9, 0),
        make_play(1, 4, 6),
        make_play(2, -1, 9),
    ]
    output_df = run_with_crashes(
        spark, tmp_path, "listening_history", build_job, *batches
    )
    assert collect_sorted_tuples(output_df, "ms_played") == [(1,), (3,), (4,)]


def test_duplicate_and_very_late_plays_are_counted_once(spark, tmp_path):
    batches = [make_play(0, 1, 0)], [make_play(0, 2, 1), make_play(-400, 1, 1)]
    output_df = run_with_crashes(
        spark, tmp_path, "listening_history", jobs.hourly_listening, *batches
    )
    assert collect_sorted_tuples(output_df) == [
        (NOON - timedelta(400), "unknown", 1),
        (NOON, "unknown", 1),
    ]


def test_new_ids_are_emitted_once(spark, tmp_path):
    known_ids_df = make_input_df(
        spark, "manifest_ids", [{"dataset": "tracks", "id": "old"}]
    )

    def build_job(stream_df, job_dir):
        return jobs.new_ids(stream_df, known_ids_df, job_dir)

    batches = [{"tracks": [track("old"), None, track("t", artists=None)]}], [
        {"tracks": [track("t", "old"), track("old")]}
    ]
    output_df = run_with_crashes(spark, tmp_path, "source_pages", build_job, *batches)
    assert collect_sorted_tuples(output_df) == [
        ("artists", "a1"),
        ("artists", "old"),
        ("tracks", "t"),
    ]


def test_deadline_alerts_are_emitted_once(spark, tmp_path):
    late_run = {"stage": "gold", "logical_date": NOON.date(), "ended_at": NOON}
    batches = [late_run | {"attempt_id": 1}], [
        late_run | {"attempt_id": 2},
        late_run | {"attempt_id": 3, "stage": "export"},
    ]
    output_df = run_with_crashes(
        spark, tmp_path, "task_runs", jobs.deadline_alerts, *batches
    )
    assert collect_sorted_tuples(output_df, "attempt_id", "minutes_late") == [
        (1, 360.0),
        (2, 360.0),
    ]


def test_replay_does_not_double_count_feature_records(spark, tmp_path):
    records = [
        record | {"landed_at": NOON}
        for record in (measures("t"), measures(""), measures("t", tempo=None))
    ]
    output_df = run_with_crashes(
        spark,
        tmp_path,
        "bronze_audio_features",
        jobs.batch_quality,
        records,
        records[:1],
    )
    assert collect_sorted_tuples(output_df) == [(NOON, 4, 1, 1, 0.5)]


def test_each_request_is_served_once(spark, data_root, tmp_path):
    model, _, _ = train_and_save(spark, f"{data_root}/sf0.001")
    request = {
        "endpoint": "recommendations",
        "target_id": model.users.first().user_id,
        "n": 2,
    }

    def build_job(stream_df, job_dir):
        return jobs.recommendations(stream_df, model, job_dir)

    batches = (
        [request | {"request_id": request_id} for request_id in request_ids]
        for request_ids in ([1, 1], [1, 2])
    )
    output_df = run_with_crashes(spark, tmp_path, "api_requests", build_job, *batches)
    assert collect_sorted_tuples(output_df, "request_id", "rank") == [
        (1, 1),
        (1, 2),
        (2, 1),
        (2, 2),
    ]


def test_single_row_batch_does_not_read_or_rewrite_existing_files(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    job_dir = tmp_path / "job"

    def ingest_tracks(*track_ids):
        rows = [
            track(track_id, file_path="a", pos=0, landed_at=NOON)
            for track_id in track_ids
        ]
        make_input_df(spark, "bronze_tracks", rows).coalesce(1).write.parquet(
            input_dir, mode="append"
        )
        job = jobs.silver_tracks(
            read_file_stream(spark, input_dir, "bronze_tracks"), str(job_dir)
        )
        job.start(availableNow=True).awaitTermination()
        return set(job_dir.rglob("*.parquet"))

    existing_files = ingest_tracks(*map(str, range(100)))
    # Deliberately corrupt the existing files so that any batch reading them fails.
    for file in existing_files:
        file.write_text("unreadable")
    new_files = ingest_tracks("7") - existing_files
    assert spark.read.parquet(*map(str, new_files)).count() == 1
    assert all(file.read_text() == "unreadable" for file in existing_files)


def test_compaction_and_uncommitted_batch_leave_rows_unchanged(spark, tmp_path):
    change_log = ChangeLog(
        spark, str(tmp_path), "key string, value int", ["key"], ["value"]
    )
    change_log.compact()
    assert collect_sorted_tuples(change_log.read()) == []
    for batch_id, rows in enumerate(
        [
            [("a", 5), ("b", 5)],
            [("a", 3), ("a", 4)],
            [("a", 9), ("b", 1), ("c", 1)],
            [("a", 0)],
        ]
    ):
        change_log.append(create_small_df(spark, rows, change_log.schema), batch_id)
        if batch_id == 1:
            change_log.compact()
    (tmp_path / "changes/3/_SUCCESS").unlink()
    for _ in range(2):
        assert collect_sorted_tuples(change_log.read()) == [
            ("a", 3),
            ("b", 1),
            ("c", 1),
        ]
        change_log.compact()
    assert all("/base/" in file for file in change_log.read().inputFiles())
