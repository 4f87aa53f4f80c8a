"""Tests comparing reports from jobs that read batch files with reference SQL run on the same records."""

import json

import pyarrow as pa
import pytest

from tests.support import connect
from tunelake.queries.sql import load_statement
from tunelake.sources.inputs import DATASETS

QUERIES_USED = ("bronze_to_silver", "catalog_refresh")


@pytest.fixture(scope="module")
def unpacked(data_dir, stated):
    """Return a DuckDB connection whose bronze views contain the records parsed from the batch files."""
    connection = connect(data_dir)
    for dataset in DATASETS:
        elements = [
            row for row in stated("batch_elements") if row["dataset"] == dataset
        ]
        records = [
            (json.loads(row["element"] or "null") or {}) | row for row in elements
        ]
        schema = (
            connection.sql(f"FROM bronze_{dataset} LIMIT 0").to_arrow_table().schema
        )
        connection.from_arrow(pa.Table.from_pylist(records, schema)).create_view(
            f"bronze_{dataset}"
        )
    return connection


def ids(connection, query_name):
    return {row[0] for row in connection.sql(load_statement(query_name)).fetchall()}


def test_silver_report(result, unpacked):
    invalid_keys = {
        row[:2]
        for row in unpacked.sql(load_statement("validate_silver_contracts")).fetchall()
    }
    expected = []
    for dataset in DATASETS:
        bronze_count = len(unpacked.sql(f"FROM bronze_{dataset}"))
        silver_count = len(ids(unpacked, f"silver_{dataset}"))
        invalid_count = sum(name == f"silver/{dataset}" for name, _ in invalid_keys)
        status = (
            "skipped"
            if not bronze_count
            else "failed" if invalid_count or not silver_count else "written"
        )
        has_prior_failure = any(row[1] == "failed" for row in expected)
        expected.append(
            (dataset, "not_run", None, None, None)
            if has_prior_failure
            else (dataset, status, bronze_count, silver_count, invalid_count)
        )
    assert [tuple(row.values()) for row in result("bronze_to_silver")] == expected


def test_refresh_report(result, stated, unpacked):
    row_counts = {
        (row["stage"], row["dataset"]): row["row_count"]
        for row in result("catalog_refresh")
    }
    assert len(row_counts) == 10
    resolved_features = stated("resolve_provider_features")
    complete_feature_ids = {
        row["track_id"]
        for row in resolved_features
        if None not in (row["danceability"], row["energy"], row["tempo"])
    }
    silver_ids = {}
    for dataset in DATASETS:
        ingested_rows = [
            row for row in stated("ingest_cycle") if row["dataset"] == dataset
        ]
        ids_with_name = {row["id"] for row in ingested_rows if row["name"] is not None}
        valid_ids = (
            {row["id"] for row in ingested_rows} & complete_feature_ids
            if dataset == "audio_features"
            else ids_with_name
        )
        silver_ids[dataset] = ids(unpacked, f"silver_{dataset}") | valid_ids
        assert row_counts["ingest", dataset] == len(ingested_rows)
    assert row_counts["silver", "tracks"] == len(silver_ids["tracks"])
    if all(
        row["status"] == "written"
        for row in result("catalog_refresh")
        if row["stage"] == "silver"
    ):
        assert row_counts["gold", "dim_artists"] == len(silver_ids["artists"])
        assert row_counts["gold", "fact_audio_features"] == len(
            silver_ids["tracks"] & silver_ids["audio_features"]
        )
    else:
        assert row_counts["gold", "dim_tracks"] is row_counts["test", "all"] is None
