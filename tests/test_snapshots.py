"""Tests that a single version history yields the silver snapshot for every date."""

import random
import re
from datetime import date, datetime, timedelta

import pytest

from tests.support import artist, make_bronze_df, measures, track, collect_sorted_tuples
from tunelake.functions.times import day_of
from tunelake.operators.silver import CLEANERS
from tunelake.operators.snapshots import build_version_history, snapshot_as_of
from tunelake.session import materialize

FIRST, LAST = date(2025, 4, 3), date(2025, 4, 7)


@pytest.mark.parametrize(
    "dataset, record",
    [("tracks", track), ("audio_features", measures), ("artists", artist)],
)
def test_snapshot_matches_full_recompute_as_of_each_date(spark, dataset, record):
    # Synthetic records that land out of file order, including missing IDs, missing required values and duplicates.
    choice = random.Random(1).choice
    records = [
        record(
            choice([None, "", *"abcdefghijklmnopqrst"]),
            file_path=f"{choice(range(12))}.json",
            landed_at=datetime(2025, 4, choice(range(1, 7)), choice([0, 23])),
            name=choice(["Name"] * 4 + [None]),
            energy=choice([0.5] * 4 + [None, float("nan")]),
            popularity=i,
            duration_ms=i,
            pos=i,
        )
        for i in range(120)
    ]
    bronze_df = make_bronze_df(
        spark, dataset, [*records, *records[::3], record("undated", landed_at=None)]
    )
    versions_df = materialize(build_version_history(bronze_df, dataset, FIRST, LAST))
    assert not versions_df.filter("displaced_on IS NOT NULL").isEmpty()
    for day in (FIRST + timedelta(offset) for offset in range(5)):
        expected_df = CLEANERS[dataset](bronze_df.filter(day_of("landed_at") <= day))
        assert snapshot_as_of(versions_df, day).dtypes == expected_df.dtypes
        assert collect_sorted_tuples(
            snapshot_as_of(versions_df, day)
        ) == collect_sorted_tuples(expected_df)
    assert collect_sorted_tuples(
        snapshot_as_of(build_version_history(bronze_df, dataset, FIRST, FIRST), FIRST)
    ) == collect_sorted_tuples(snapshot_as_of(versions_df, FIRST))


@pytest.mark.parametrize("last, passes", [(FIRST, 1), (LAST, 2)])
def test_each_pass_limits_hot_key_rows_before_shuffle(spark, capsys, last, passes):
    bronze_df = make_bronze_df(spark, "tracks", [track("t1")] * 100)
    build_version_history(bronze_df, "tracks", FIRST, last).explain()
    assert (
        len(re.findall(r"row_number\(\), 1, Partial", capsys.readouterr().out))
        == passes
    )
