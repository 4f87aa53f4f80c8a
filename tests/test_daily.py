"""Tests for daily runs and building gold tables from daily partitions."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from tests.support import (
    NOON,
    artist,
    make_bronze_df,
    with_read_counter,
    make_input_df,
    measures,
    track,
    collect_sorted_tuples,
)
from tunelake.operators.silver import CLEANERS
from tunelake.plans.daily import catch_up, read_published_gold
from tunelake.plans.gold import daily_silver_to_gold, read_registered_table
from tunelake.plans.refresh import LakePaths
from tunelake.plans.silver import load_daily
from tunelake.queries.catalog import daily_partitions_to_gold


def test_catch_up_publishes_only_valid_fresh_dates_and_is_idempotent(
    spark, tmp_path, caplog
):
    batches = [
        (1, 12, "tracks/1.json", [track("t1")]),
        (1, 23, "artists/1.json", [artist("a1")]),
        (2, 12, "tracks/2.json", [track("t2")]),
        (2, 23, "audio_features/1.json", [measures("t1")]),
        (3, 12, "tracks/3.json", [None]),
        (3, 12, "artists/2.json", []),
        (4, 0, "tracks/4.json", [track("t3", popularity=101)]),
    ]
    files = [
        {
            "file_path": path,
            "landed_at": datetime(2025, 4, day, hour),
            "body": json.dumps(records),
        }
        for day, hour, path, records in batches
    ]
    page = {
        "page_id": 1,
        "endpoint": "top_tracks",
        "fetched_at": datetime(2025, 4, 3),
        "tracks": [track("t1")] * 2,
    }
    pages = [page, page | {"page_id": 2, "time_range": "../up"}]
    lake = LakePaths.under(str(tmp_path))
    inputs = make_input_df(spark, "bronze_files", files), make_input_df(
        spark, "source_pages", pages
    )
    with pytest.raises(FileNotFoundError):
        read_published_gold(spark, lake)
    expected_gold = date(2025, 4, 2), 2, 1, 1
    for _ in range(2):
        assert [
            outcome[1:]
            for outcome in catch_up(*inputs, lake, date(2025, 4, 1), date(2025, 4, 4))
        ] == [
            (0, "empty", "audio_features", None, None, None, None),
            (0, "published", None, *expected_gold),
            (2, "stale", "artists", *expected_gold),
            (0, "invalid", "tracks", *expected_gold),
        ]
    assert "silver/artists breaks contract 1.0.0" in caplog.text
    assert collect_sorted_tuples(
        read_published_gold(spark, lake)["dim_tracks"], "track_id"
    ) == [("t1",), ("t2",)]
    assert (
        len(list(Path(lake.bronze).rglob("*.json"))) == 1
        and len(list(tmp_path.glob("*/daily/*/*/v*"))) == 6
    )


def test_catch_up_reads_pages_and_cleans_records_once_per_date_range(
    spark, tmp_path, monkeypatch
):
    batches = [
        (1, "tracks/5.json", [track("t1", name="First"), track(None), None]),
        (2, "tracks/4.json", [track("t1", popularity=101)]),
        (
            3,
            "tracks/3.json",
            [track("t1", name=None), track("t1", name="Mended"), track("t2")],
        ),
        *((day, f"artists/{day}.json", [artist("a1")]) for day in (1, 2, 3)),
        *((day, f"audio_features/{day}.json", [measures("t1")]) for day in (1, 2, 3)),
    ]
    files = [
        {
            "file_path": path,
            "landed_at": datetime(2025, 4, day, 12),
            "body": json.dumps(records),
        }
        for day, path, records in batches
    ]
    page_rows = [
        {
            "page_id": day,
            "endpoint": "top_tracks",
            "fetched_at": datetime(2025, 4, day),
            "tracks": [track("t1")] * day,
        }
        for day in (1, 2, 4)
    ]
    pages, rows_read = with_read_counter(
        make_input_df(spark, "source_pages", page_rows)
    )
    cleaner_calls = []
    clean_tracks = CLEANERS["tracks"]
    lake = LakePaths.under(str(tmp_path))
    monkeypatch.setitem(
        CLEANERS,
        "tracks",
        lambda raw_df, **options: cleaner_calls.append(raw_df)
        or clean_tracks(raw_df, **options),
    )
    outcomes = catch_up(
        make_input_df(spark, "bronze_files", files * 2),
        pages,
        lake,
        date(2025, 4, 1),
        date(2025, 4, 3),
    )
    assert [outcome[1:3] for outcome in outcomes] == [
        (1, "published"),
        (2, "invalid"),
        (0, "published"),
    ]
    silver_partitions = [
        read_registered_table(spark, f"{lake.silver}/daily/2025-04-0{day}", "tracks")
        for day in (1, 3)
    ]
    assert [collect_sorted_tuples(df, "name") for df in silver_partitions] == [
        [("First",)],
        [("Mended",), ("Song",)],
    ]
    assert sorted(file.parent.name for file in Path(lake.bronze).rglob("*.json")) == [
        "2025-04-01",
        "2025-04-02",
    ]
    assert (rows_read.value, len(cleaner_calls)) == (len(page_rows), 1)


def test_empty_input_halts_each_date_and_empty_range_returns_no_runs(spark, tmp_path):
    inputs = (
        make_input_df(spark, "bronze_files", []),
        make_input_df(spark, "source_pages", []),
        LakePaths.under(str(tmp_path)),
    )
    start_date = date(2025, 4, 1)
    end_date = date(2025, 4, 2)
    assert [outcome[1:5] for outcome in catch_up(*inputs, start_date, end_date)] == [
        (0, "empty", "tracks", None)
    ] * 2
    assert catch_up(*inputs, end_date, start_date) == []


def test_gold_deduplicates_to_full_row_from_latest_partition(spark, tmp_path):
    next_day = NOON + timedelta(1)
    records = {
        "tracks": [
            track("t1"),
            track("t1", "a2", popularity=None, landed_at=next_day),
            track("t1", landed_at=next_day),
            track("t2"),
        ],
        "audio_features": [
            measures("t1"),
            measures("t1", tempo=150.0, landed_at=next_day),
        ],
        "artists": [
            artist("a2"),
            artist("a2", genres=["jazz"], popularity=50, landed_at=next_day),
        ],
    }
    bronze = {name: make_bronze_df(spark, name, rows) for name, rows in records.items()}
    for name, raw_df in bronze.items():
        raw_df.write.parquet(f"{tmp_path}/bronze_{name}.parquet")
    assert collect_sorted_tuples(daily_partitions_to_gold(spark, str(tmp_path))) == [
        ("t1", "Song", None, "a2", "album", "jazz", 0.2, next_day.date(), 1, 2, 1, 0.5),
        ("t2", "Song", 50, "a1", "album", "unknown", 0.5, NOON.date(), 0, 1, 0, None),
    ]
    daily_silver = {
        name: load_daily(raw_df, name, f"{tmp_path}/{name}")
        for name, raw_df in bronze.items()
    }
    gold_tables = daily_silver_to_gold(
        spark,
        {name: df.union(df) for name, df in daily_silver.items()},
        f"{tmp_path}/gold",
    )
    assert [table.count() for table in gold_tables.values()] == [2, 1, 1]
