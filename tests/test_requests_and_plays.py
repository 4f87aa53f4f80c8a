"""Edge case tests for request validation and the listening fact table."""

import logging
from datetime import timedelta

from tests.support import NOON, make_input_df, collect_sorted_tuples
from tunelake.operators.requests import parse_recommendation_requests
from tunelake.plans.gold import build_listening_fact
from tunelake.session import create_small_df

ID = "a1" * 11


def test_request_statuses(spark):
    cases = [
        ({"target_id": "", "n": 0}, "bad_user", None),
        ({"n": 101, "liked_track_ids": "x"}, "bad_n", None),
        ({"liked_track_ids": f"{ID},"}, "bad_ids", None),
        ({"liked_track_ids": f"{ID}\n"}, "bad_ids", None),
        ({"liked_track_ids": ",".join([ID] * 5 + ["é" * 22])}, "bad_ids", None),
        ({"liked_track_ids": ",".join([ID] * 20_000)}, "accepted", [ID] * 5),
        ({"liked_track_ids": ""}, "accepted", []),
    ]
    defaults = {"endpoint": "recommendations", "target_id": "u"}
    rows = [defaults | {"request_id": i} | case[0] for i, case in enumerate(cases)]
    parsed_df = parse_recommendation_requests(
        make_input_df(spark, "api_requests", rows * 2)
    )
    assert collect_sorted_tuples(parsed_df, "request_id", "status", "seeds") == [
        (i, *case[1:]) for i, case in enumerate(cases)
    ]


def make_play(offset_seconds=0, **overrides):
    defaults = {"user_id": "u", "track_id": "t", "ms_played": 1, "landed_at": NOON}
    return (
        defaults | {"played_at": NOON + timedelta(seconds=offset_seconds)} | overrides
    )


def test_listening_fact_keeps_latest_valid_record(spark, tmp_path, caplog):
    corrections = [
        make_play(ms_played=ms, landed_at=NOON + timedelta(days))
        for days, ms in ((0, 9), (1, 0), (2, -1))
    ]
    history_df = make_input_df(
        spark,
        "listening_history",
        [*corrections, make_play(track_id="T"), make_play(played_at=None)],
    )
    with caplog.at_level(logging.INFO, "tunelake"):
        for _ in range(2):
            fact_df = build_listening_fact(
                history_df,
                create_small_df(spark, [("t",)], "track_id string"),
                str(tmp_path),
            )
    assert collect_sorted_tuples(fact_df, "ms_played") == [(0,)]
    assert (tmp_path / "v00000001/play_date=2025-04-01").is_dir()
    assert "2 invalid, 1 unmatched, 1 duplicates" in caplog.text
