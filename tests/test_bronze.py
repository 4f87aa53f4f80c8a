"""Reading and writing raw batch files. The broken JSON here is made up for the tests."""

import json

import pytest

from tests.support import (
    NOON,
    make_bronze_df,
    make_input_df,
    track,
    collect_sorted_tuples,
)
from tunelake.sources import bronze
from tunelake.sources.files import write_files

BODIES = {
    '[{"id": "a"}, null]': ("loaded", 2, 1),
    ' \n[\n  {"id": "\\u00e9", "name": "],["}\n]\n': ("loaded", 1, 0),
    "[]": ("loaded", 0, 0),
    '{"id": "a"}': ("not_a_list", None, None),
    "null": ("not_a_list", None, None),
    "12": ("not_a_list", None, None),
    '"[1]"': ("not_a_list", None, None),
    '[{"id": "a"}, {"id": ': ("malformed", None, None),
    '[{"id": "a"}] trailing': ("malformed", None, None),
    '[{"id": "a"}][]': ("malformed", None, None),
    "[], []": ("malformed", None, None),
    "[]]": ("malformed", None, None),
    '[{"id": "a"},]': ("malformed", None, None),
    "[{'id': 'a'}]": ("malformed", None, None),
    '[{"tempo": NaN}]': ("malformed", None, None),
    '[{"tempo": +INF}]': ("malformed", None, None),
    "Infinity": ("malformed", None, None),
    "{} {}": ("malformed", None, None),
    "<html>": ("malformed", None, None),
    "  ": ("malformed", None, None),
    None: ("malformed", None, None),
}


def make_bronze_files(spark, bodies_by_path: dict):
    return make_input_df(
        spark,
        "bronze_files",
        [{"file_path": path, "body": body} for path, body in bodies_by_path.items()],
    )


def test_loads_only_files_with_a_single_valid_json_array(spark):
    bodies_by_path = {
        f"tracks/{index}.json": body for index, body in enumerate(BODIES)
    } | {"loose.JSON": "[]"}
    audit_by_path = {
        row.file_path: tuple(row)[1:]
        for row in bronze.audit_files(
            make_bronze_files(spark, bodies_by_path)
        ).collect()
    }
    assert audit_by_path.pop("loose.JSON") == ("loose.JSON", "ignored", None, None)
    assert {
        bodies_by_path[path]: row[1:] for path, row in audit_by_path.items()
    } == BODIES


def test_reads_json_files_regardless_of_name(spark, tmp_path, caplog):
    names = [
        "_first.json",
        ".hidden/a.json",
        "day=1/é [x]*.json",
        "a:b%20c.json",
        "deep.json/er/b.json",
    ]
    valid_files = {f"tracks/{name}": json.dumps([{"id": name}]) for name in names}
    excluded_files = {
        "tracks/a.tmp": "[{}]",
        "tracks/cut.json": "[{",
        "tracks/empty.json": None,
        "Tracks/a.json": "[{}]",
    }
    bronze_dir = str(tmp_path / "a lake é")
    write_files(make_bronze_files(spark, valid_files | excluded_files), bronze_dir)
    records = bronze.parse_batch_records(
        bronze.read_batches(spark, bronze_dir), "tracks"
    )
    assert dict(collect_sorted_tuples(records, "file_path", "id")) == {
        f"tracks/{name}": name for name in names
    }
    assert "Skipped 2 " in caplog.text


def test_missing_directory_returns_no_batches(spark, tmp_path):
    assert bronze.read_batches(spark, str(tmp_path / "absent")).count() == 0


def test_write_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="leaves its folder"):
        write_files(
            make_bronze_files(spark, {"../escape.json": "[]"}), str(tmp_path / "bronze")
        )


def test_batch_writes_round_trip_and_are_idempotent(spark, tmp_path):
    records = make_bronze_df(
        spark,
        "tracks",
        [track(f"t{i}", name=f'歌 "{i}"\n', popularity=None) for i in range(30)],
    )
    records = records.drop("file_path", "pos", "landed_at")
    for _ in range(2):
        write_files(
            bronze.build_batch_files(
                records, 3 * bronze.RECORDS_PER_BATCH, "tracks", NOON
            ),
            str(tmp_path),
        )
    assert len(list(tmp_path.glob("tracks/2025-04-01/*"))) == 3
    reloaded = bronze.parse_batch_records(
        bronze.read_batches(spark, str(tmp_path)), "tracks"
    )
    assert collect_sorted_tuples(reloaded, *records.columns) == collect_sorted_tuples(
        records
    )
