"""Command-line interface. Each command is one scheduler task and exits with status 1 if its checks fail."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from tunelake.operators.ingestion import TRACKS_PER_GENRE
from tunelake.operators.validation import ContractError, assert_contract_status
from tunelake.plans import daily, gold, ingest, serving, silver, training
from tunelake.plans.refresh import LakePaths, refresh_catalog
from tunelake.queries.catalog import read_bronze_tables
from tunelake.queries.index import QUERIES
from tunelake.queries.quality import contract_status
from tunelake.recommender.hybrid import COLLAB_WEIGHT
from tunelake.recommender.model import COMPONENTS
from tunelake.recommender.profiles import Noise
from tunelake.session import build_session, releasing_stages
from tunelake.sources.bronze import parse_batch_records, read_batches
from tunelake.sources.inputs import read_input
from tunelake.sources.manifest import Manifest
from tunelake.streaming import jobs
from tunelake.streaming.feeds import read_file_stream

log = logging.getLogger(__name__)

# Streaming job name -> (input table, job function, optional loader for a static input from the lake).
STREAMS = {
    "tracks": ("bronze_tracks", jobs.silver_tracks, None),
    "new-ids": (
        "source_pages",
        jobs.new_ids,
        lambda spark, lake: Manifest(spark, lake.manifest).ids(),
    ),
    "feature-quality": ("bronze_audio_features", jobs.batch_quality, None),
    "plays": (
        "listening_history",
        jobs.listening_facts,
        lambda spark, lake: gold.read_registered_table(spark, lake.gold, "dim_tracks"),
    ),
    "hourly-plays": ("listening_history", jobs.hourly_listening, None),
    "answers": (
        "api_requests",
        jobs.recommendations,
        lambda spark, lake: training.load_latest_model(spark, lake.models),
    ),
    "deadline-alerts": ("task_runs", jobs.deadline_alerts, None),
}

OPTIONS = {
    "job": {"choices": STREAMS},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "--data": {"required": True, "help": "folder of the input tables"},
    "--lake": {
        "required": True,
        "type": LakePaths.under,
        "help": "folder that holds all layers",
    },
    "--out": {"help": "new folder to store the result in, instead of showing it"},
    "--run-id": {"required": True, "help": "repeat an id to resume that run"},
    "--genres": {
        "nargs": "+",
        "help": "search these genres instead of each user's own",
    },
    "--tracks-per-genre": {"type": int, "default": TRACKS_PER_GENRE},
    "--inbox": {"required": True, "help": "folder in which the files arrive"},
    "--every": {
        "help": "keep running at this interval, such as '1 minute', instead of catching up once"
    },
    "--target": {"choices": gold.TARGETS, "default": "folders"},
    "--jdbc-url": {"required": True},
    "--first": {"required": True, "type": date.fromisoformat},
    "--last": {"required": True, "type": date.fromisoformat},
    "--as-of": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "the UTC moment to judge freshness at",
    },
    "--components": {"type": int, "default": COMPONENTS},
    "--noise": {
        "action": "store_const",
        "const": Noise(),
        "help": "add repeatable noise to the profile scores",
    },
    "--collab-weight": {"type": float, "default": COLLAB_WEIGHT},
}


def _report_outcomes(outcomes: list) -> list:
    for outcome in outcomes:
        print(json.dumps(outcome._asdict(), default=str))
    return outcomes


def _read_source_responses(spark: SparkSession, args: argparse.Namespace):
    return (
        read_input(spark, args.data, name)
        for name in ("source_pages", "provider_responses")
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a predefined query."""
    result = QUERIES[args.name](spark, args.data)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(50, truncate=40)
    return True


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Ingest, clean, model and test in one resumable run."""
    outcomes = _report_outcomes(
        refresh_catalog(*_read_source_responses(spark, args), args.lake, args.run_id)
    )
    return all(outcome.status not in ("failed", "not_run") for outcome in outcomes)


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Ingest the personal lists and all new records into bronze."""
    pages, responses = _read_source_responses(spark, args)
    ingest.land_personal_lists(pages, args.lake.bronze)
    manifest = Manifest(spark, args.lake.manifest)
    cycle = ingest.ingest_cycle(
        pages, responses, manifest, args.lake.bronze, args.genres, args.tracks_per_genre
    )
    print(json.dumps(cycle.counts))
    return True


def _backfill_features(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Backfill missing audio features for tracks in the manifest."""
    existing_features = parse_batch_records(
        read_batches(spark, args.lake.bronze, ["audio_features"]), "audio_features"
    )
    known_ids = Manifest(spark, args.lake.manifest).ids()
    responses = read_input(spark, args.data, "provider_responses")
    ingest.backfill_audio_features(
        known_ids, existing_features, responses, args.lake.bronze
    )
    return True


def _build_silver(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Clean the bronze data and write the silver tables."""
    outcomes = _report_outcomes(
        silver.bronze_to_silver(spark, args.lake.bronze, args.lake.silver)
    )
    return all(outcome.status != "failed" for outcome in outcomes)


def _backfill_tracks(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Rebuild the daily track partitions for a date range."""
    bronze_df = read_input(spark, args.data, "bronze_tracks")
    silver.load_daily(
        bronze_df, "tracks", f"{args.lake.silver}/daily_tracks", args.first, args.last
    )
    return True


def _build_daily_gold(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Rebuild all daily partitions for a date range, then build the star schema from the latest row per id."""
    partitions = {
        name: silver.load_daily(
            bronze_df, name, f"{args.lake.silver}/daily_{name}", args.first, args.last
        )
        for name, bronze_df in read_bronze_tables(spark, args.data).items()
    }
    gold.daily_silver_to_gold(spark, partitions, args.lake.gold)
    return True


def _check_contracts(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Check that every silver dataset is non-empty, valid and fresh."""
    try:
        assert_contract_status(contract_status(spark, args.data, args.as_of))
    except ContractError as error:
        log.error("%s", error)
        return False
    return True


def _catch_up(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run the daily pipeline for a date range, publishing gold only when silver is valid and fresh."""
    files, pages = (
        read_input(spark, args.data, name) for name in ("bronze_files", "source_pages")
    )
    outcomes = _report_outcomes(
        daily.catch_up(files, pages, args.lake, args.first, args.last)
    )
    return all(outcome.status == "published" for outcome in outcomes)


def _build_gold(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Build the star schema, then run its data tests."""
    outcomes = _report_outcomes(
        gold.silver_to_gold(spark, args.lake.silver, args.lake.gold, args.target)
    )
    return all(outcome.passed for outcome in outcomes)


def _build_gated_gold(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Build the star schema with a quality gate before each write."""
    outcomes = _report_outcomes(
        gold.silver_to_gold_gated(spark, args.lake.silver, args.lake.gold)
    )
    return all(outcome.written for outcome in outcomes)


def _export(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Export the star schema to a warehouse database over JDBC."""
    gold.export_to_database(spark, args.lake.gold, args.jdbc_url)
    return True


def _build_play_fact(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Rebuild the listening history fact table."""
    history = read_input(spark, args.data, "listening_history")
    tracks = gold.read_registered_table(spark, args.lake.gold, "dim_tracks")
    gold.build_listening_fact(
        history, tracks, f"{args.lake.gold}/fact_listening_history"
    )
    return True


def _train(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Train the recommender on the gold tables and save it as a new model version."""
    profiles = read_input(spark, args.data, "taste_profiles")
    version_path = training.new_version_path(args.lake.models)
    training.train_recommender(
        profiles, args.lake.gold, version_path, args.components, args.noise
    )
    return True


def _retrain(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Backfill the weekly model versions for a date range."""
    profiles = read_input(spark, args.data, "taste_profiles")
    dates = training.get_retraining_dates(args.first, args.last)
    _report_outcomes(
        training.retrain(
            read_bronze_tables(spark, args.data), profiles, dates, args.lake.models
        )
    )
    return True


def _serve(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Serve all recommendation requests with the latest model."""
    requests = read_input(spark, args.data, "api_requests")
    path = f"{args.lake.gold}/recommendations"
    serving.serve_recommendations(
        requests, args.lake.models, args.lake.gold, path, args.collab_weight
    )
    return True


def _build_stream_job(spark: SparkSession, args: argparse.Namespace) -> jobs.StreamJob:
    table, build_job, load_static_input = STREAMS[args.job]
    static_inputs = [load_static_input(spark, args.lake)] if load_static_input else []
    return build_job(
        read_file_stream(spark, args.inbox, table),
        *static_inputs,
        f"{args.lake.streams}/{args.job}",
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a streaming job on the Parquet files that arrive in a directory."""
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    _build_stream_job(spark, args).start(**trigger).awaitTermination()
    return True


def _compact(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Compact a streaming job's stored micro-batches into one table for faster reads."""
    _build_stream_job(spark, args).compact()
    return True


def _publish_schemas(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Publish the data contracts as JSON Schema documents."""
    gold.publish_schemas(spark, args.lake.schemas)
    return True


COMMANDS = {
    "query": (_run_query, "name", "--data", "--out"),
    "refresh": (_run_refresh, "--data", "--lake", "--run-id"),
    "ingest": (_run_ingest, "--data", "--lake", "--genres", "--tracks-per-genre"),
    "backfill-features": (_backfill_features, "--data", "--lake"),
    "silver": (_build_silver, "--lake"),
    "backfill-tracks": (_backfill_tracks, "--data", "--lake", "--first", "--last"),
    "daily-gold": (_build_daily_gold, "--data", "--lake", "--first", "--last"),
    "check-contracts": (_check_contracts, "--data", "--as-of"),
    "catch-up": (_catch_up, "--data", "--lake", "--first", "--last"),
    "gold": (_build_gold, "--lake", "--target"),
    "gated-gold": (_build_gated_gold, "--lake"),
    "export": (_export, "--lake", "--jdbc-url"),
    "plays": (_build_play_fact, "--data", "--lake"),
    "train": (_train, "--data", "--lake", "--components", "--noise"),
    "retrain": (_retrain, "--data", "--lake", "--first", "--last"),
    "serve": (_serve, "--data", "--lake", "--collab-weight"),
    "stream": (_stream, "job", "--inbox", "--lake", "--every"),
    "compact": (_compact, "job", "--inbox", "--lake"),
    "schemas": (_publish_schemas, "--lake"),
}


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tunelake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, *options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tunelake").setLevel(logging.INFO)
    with releasing_stages():
        return 0 if args.run(build_session(), args) else 1
