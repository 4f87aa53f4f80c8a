"""Tests for billing exports with restatements, date gaps and credits."""

from datetime import date, timedelta

import pytest

from tests.support import NOON, make_input_df, collect_sorted_tuples
from tunelake.operators.costs import daily_costs, running_totals
from tunelake.sources.tables import get_current_version, write_csv, write_json_lines


def test_daily_costs_use_latest_export_and_round_trip_through_csv(spark, tmp_path):
    service = {"workspace_id": 1, "service_name": ' Storage, "hot" '}
    start_date = date(2025, 3, 31)
    amounts = [
        (0, 0, 9.0),
        (0, 1, 2.0),
        (0, 1, 2.0),
        (1, 0, 5.0),
        (1, 1, float("nan")),
        (2, 0, None),
        (4, 0, -0.5),
    ]
    rows = [
        service
        | {
            "usage_date": start_date + timedelta(usage_offset),
            "exported_at": NOON + timedelta(export_offset),
            "cost_usd": cost_usd,
        }
        for usage_offset, export_offset, cost_usd in amounts
    ]
    daily_df = daily_costs(make_input_df(spark, "cloud_costs", rows))
    totals = running_totals(daily_df).sort("usage_date").collect()
    assert [tuple(row)[3:] for row in totals] == [
        (2, 2, 2),
        (0, 0, 2),
        (0, 0, 2),
        (-0.5, -0.5, 1.5),
    ]
    export_path = write_csv(daily_df, str(tmp_path))
    assert collect_sorted_tuples(
        spark.read.csv(export_path, daily_df.schema, header=True, escape='"')
    ) == collect_sorted_tuples(daily_df)


@pytest.mark.parametrize(
    "write, file_format", [(write_csv, "csv"), (write_json_lines, "json")]
)
def test_failed_export_preserves_previous_version_and_unrelated_files(
    spark, tmp_path, write, file_format
):
    def read_current_export():
        return collect_sorted_tuples(
            spark.read.load(
                get_current_version(spark, str(tmp_path)),
                file_format,
                "id long",
                header=True,
            )
        )

    (tmp_path / "notes.txt").write_text("kept")
    write(spark.range(2), str(tmp_path))
    with pytest.raises(Exception, match="task failed"):
        write(
            spark.range(8).selectExpr(
                "if(id = 7, raise_error('task failed'), id) AS id"
            ),
            str(tmp_path),
        )
    assert read_current_export() == [(0,), (1,)]
    write(spark.range(5, 6), str(tmp_path))
    assert (
        read_current_export() == [(5,)]
        and (tmp_path / "notes.txt").read_text() == "kept"
    )
