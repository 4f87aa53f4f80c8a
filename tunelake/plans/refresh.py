"""Resumable end-to-end catalogue refresh: ingest, silver, gold and data tests."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, fields
from typing import NamedTuple

from pyspark.sql import DataFrame

from tunelake.plans.gold import build_gold, run_model_tests
from tunelake.plans.ingest import ingest_cycle, land_personal_lists
from tunelake.plans.silver import bronze_to_silver
from tunelake.registry import GOLD_TABLES
from tunelake.session import run_in_parallel
from tunelake.sources.bronze import landing_order
from tunelake.sources.folders import read_json, write_json
from tunelake.sources.manifest import Manifest


@dataclass(frozen=True)
class LakePaths:
    """Storage location of each layer. Accepts any Hadoop path or URI."""

    bronze: str
    silver: str
    gold: str
    manifest: str
    runs: str
    models: str
    schemas: str
    streams: str

    @classmethod
    def under(cls, root: str) -> LakePaths:
        return cls(*(f"{root}/{field.name}" for field in fields(cls)))


class StageResult(NamedTuple):
    stage: str
    dataset: str
    status: str
    row_count: int | None = None


def refresh_catalog(
    pages: DataFrame, responses: DataFrame, lake: LakePaths, run_id: str
) -> list[StageResult]:
    """Run the ingest, silver, gold and test stages, each reading the previous stage's output.

    Each successful stage checkpoints its results under `run_id`. Rerunning with the same id skips completed
    stages and retries the rest. Every stage is idempotent.
    """
    spark = pages.sparkSession

    def run_ingest():
        land_personal_lists(pages, lake.bronze)
        cycle = ingest_cycle(
            pages, responses, Manifest(spark, lake.manifest), lake.bronze
        )
        return [
            (dataset, "written" if count else "skipped", count)
            for dataset, count in cycle.counts.items()
        ]

    def run_silver():
        results = bronze_to_silver(spark, lake.bronze, lake.silver, landing_order())
        return [(result.dataset, result.status, result.row_count) for result in results]

    def run_gold():
        tables = build_gold(spark, lake.silver, lake.gold)
        counts = run_in_parallel(spark, lambda name: tables[name].count(), tables)
        return [(name, "written", count) for name, count in counts.items()]

    def run_tests():
        failures = sum(
            result.failed_tests
            for result in run_model_tests(spark, lake.silver, lake.gold)
        )
        return [("all", "failed" if failures else "passed", failures)]

    def run_stage(
        stage: str, stage_fn: Callable[[], list[tuple]], *success_statuses: str
    ) -> list[StageResult]:
        checkpoint_path = f"{lake.runs}/{run_id}/{stage}.json"
        if saved_results := read_json(spark, checkpoint_path):
            return [StageResult(**row) for row in saved_results]
        results = [StageResult(stage, *row) for row in stage_fn()]
        if all(result.status in success_statuses for result in results):
            write_json(spark, checkpoint_path, [result._asdict() for result in results])
        return results

    ingest_results = run_stage("ingest", run_ingest, "written", "skipped")
    silver_results = run_stage("silver", run_silver, "written")
    if all(result.status == "written" for result in silver_results):
        return (
            ingest_results
            + silver_results
            + run_stage("gold", run_gold, "written")
            + run_stage("test", run_tests, "passed")
        )
    gold_results = [StageResult("gold", name, "not_run") for name in GOLD_TABLES]
    return [
        *ingest_results,
        *silver_results,
        *gold_results,
        StageResult("test", "all", "not_run"),
    ]
