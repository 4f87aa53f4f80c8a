"""Tests for quality gates, data contracts and data tests."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    NOON,
    artist,
    make_bronze_df,
    measures,
    track,
    collect_sorted_tuples,
)
from tunelake.cli import main
from tunelake.operators import validation
from tunelake.operators.data_tests import run_data_tests
from tunelake.operators.quality import DataQualityError, assert_quality, quality_report
from tunelake.operators.silver import clean_tracks
from tunelake.operators.validation import (
    ContractError,
    assert_contract_status,
    contract_status,
    enforce_contract,
)
from tunelake.registry import CONTRACTS
from tunelake.session import create_small_df

TRACKS_CONTRACT = CONTRACTS["tracks"]


def test_quality_gate_reports_all_issues(spark):
    df = create_small_df(
        spark, [(None, 1.0), (None, float("nan")), ("", 2.0)], "id string, level double"
    )
    with pytest.raises(
        DataQualityError,
        match="nulls in id=2,level=1, 1 duplicate keys, 1 required columns missing",
    ):
        assert_quality(quality_report(df, "levels", ["id", "level", "absent"], ["id"]))
    with pytest.raises(DataQualityError, match="no rows"):
        assert_quality(quality_report(df.limit(0), "levels", ["id"], ["id"]))
    assert_quality(quality_report(df.dropna(), "levels", ["id"], ["id"]))


def test_contract_rejects_unexpected_missing_and_mistyped_columns(spark):
    valid_df = clean_tracks(make_bronze_df(spark, "tracks", [track("t")]))
    enforce_contract(valid_df.drop("album_name"), TRACKS_CONTRACT)
    invalid_df = valid_df.drop("name").withColumns(
        {"extra": lit(1), "popularity": lit("high")}
    )
    with pytest.raises(
        ContractError,
        match="unexpected column extra; missing column name; popularity is string",
    ):
        enforce_contract(invalid_df, TRACKS_CONTRACT)


def test_contract_error_counts_all_invalid_rows_and_lists_ten(spark):
    records = [track("fine"), *(track(f"t{i}", popularity=101) for i in range(12))]
    with pytest.raises(ContractError, match=r"1\.0\.0.*12 of 13 rows invalid") as error:
        enforce_contract(
            clean_tracks(make_bronze_df(spark, "tracks", records)), TRACKS_CONTRACT
        )
    assert str(error.value).count("breaks rule range") == 10


def test_stale_data_raises_contract_error(spark):
    bronze_df = make_bronze_df(
        spark, "tracks", [track("t"), track("future", landed_at=NOON + timedelta(9))]
    )
    deadline = NOON + timedelta(hours=25)
    assert_contract_status(
        contract_status(clean_tracks(bronze_df), bronze_df, TRACKS_CONTRACT, deadline)
    )
    with pytest.raises(ContractError, match="silver/tracks breaks contract 1.0.0"):
        assert_contract_status(
            contract_status(
                clean_tracks(bronze_df),
                bronze_df,
                TRACKS_CONTRACT,
                deadline + timedelta(microseconds=1),
            )
        )


def test_uniqueness_counts_duplicate_values_and_ignores_nulls(spark):
    rows = [("a", "x"), ("a", None), ("a", "x"), (None, "x"), (None, "x")]
    results_df = run_data_tests(
        {
            "stg_silver_tracks": create_small_df(
                spark, rows, "track_id string, name string"
            )
        }
    )
    assert collect_sorted_tuples(
        results_df, "column_name", "test_name", "failures"
    ) == [
        ("name", "not_null", 1),
        ("track_id", "not_null", 2),
        ("track_id", "unique", 1),
    ]


def test_violations_are_traced_to_source_files_of_deduplicated_records(spark):
    records = [
        track("fine"),
        track("t1", popularity=101),
        track("t2", popularity=-1),
        track("t3", popularity=None),
    ]
    later_records = [
        track("fine", popularity=999, file_path="b.json"),
        track("t4", duration_ms=-1, file_path="b.json"),
    ]
    sources_df = validation.violation_sources(
        make_bronze_df(spark, "tracks", records + later_records), TRACKS_CONTRACT
    )
    assert collect_sorted_tuples(
        sources_df, "file_path", "column_name", "rule", "records", "first_pos"
    ) == [
        ("a.json", "popularity", "range", 2, 1),
        ("a.json", "popularity", "required", 1, 3),
        ("b.json", "duration_ms", "range", 1, 5),
    ]


def test_check_contracts_command_fails_on_stale_data(spark, tmp_path):
    for dataset, record in {
        "tracks": track("t"),
        "audio_features": measures("t"),
        "artists": artist("a"),
    }.items():
        make_bronze_df(spark, dataset, [record]).write.parquet(
            f"{tmp_path}/bronze_{dataset}.parquet"
        )
    command = ["check-contracts", "--data", str(tmp_path), "--as-of"]
    assert [
        main([*command, str(NOON + timedelta(hours=hours))]) for hours in (25, 26)
    ] == [0, 1]
