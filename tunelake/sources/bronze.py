"""Parse and build bronze layer files, each containing one JSON array of raw records."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    col,
    collect_list,
    concat,
    count,
    from_json,
    get,
    inline,
    isnull,
    lit,
    md5,
    pmod,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    substring_index,
    to_json,
    when,
    xxhash64,
)

from tunelake.session import materialize
from tunelake.sources.files import read_files
from tunelake.sources.inputs import DATASETS, RECORD_SCHEMAS

log = logging.getLogger(__name__)

RECORDS_PER_BATCH = 20_000
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_EOF_SENTINEL = "end of file 5d1c0e7a"


def parse_files(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Assign a parse status to (file_path, body) rows and split valid arrays into `elements` of raw JSON strings.

    Spark's parser stops after the first value and ignores trailing text. To detect this, each body is
    wrapped in a two-element array with an EOF sentinel, and is valid only if the sentinel parses second.
    """
    is_json = col("file_path").endswith(".json")
    is_list = col("body").rlike(r"\A\s*\[")

    def parse_with_sentinel(sentinel: str, schema: str) -> Column:
        return from_json(
            concat(lit("["), "body", lit(f",{sentinel}]")), schema, _STRICT_JSON_OPTIONS
        )

    def ends_with_sentinel(col_name: str, sentinel: Column) -> Column:
        return (array_size(col_name) == 2) & (get(col_name, 1) == sentinel)

    parsed = struct(
        when(
            is_json & is_list,
            parse_with_sentinel(f'["{_EOF_SENTINEL}"]', "array<array<string>>"),
        ).alias("as_list"),
        when(
            is_json & ~is_list,
            parse_with_sentinel(f'"{_EOF_SENTINEL}"', "array<string>"),
        ).alias("as_value"),
    )
    is_valid_array = ends_with_sentinel("as_list", array(lit(_EOF_SENTINEL)))
    status = (
        when(~is_json, "ignored")
        .when(is_valid_array, "loaded")
        .when(ends_with_sentinel("as_value", lit(_EOF_SENTINEL)), "not_a_list")
        .otherwise("malformed")
    )
    # The generator blocks predicate pushdown, which would inline the parse into later filters and repeat it.
    return files.select("file_path", *passthrough_cols, inline(array(parsed))).select(
        "file_path",
        *passthrough_cols,
        substring_index("file_path", "/", 1).alias("dataset"),
        status.alias("status"),
        when(is_valid_array, get("as_list", 0)).alias("elements"),
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Return each file's parse status, element count and null element count."""
    return parse_files(files).select(
        "file_path",
        "dataset",
        "status",
        array_size("elements").cast("bigint").alias("elements"),
        array_size(F.filter("elements", isnull)).cast("bigint").alias("null_elements"),
    )


def read_batches(
    spark: SparkSession, bronze_dir: str, datasets: Sequence[str] = DATASETS
) -> DataFrame:
    """Parse and materialize the batch files of the given datasets, logging a warning if any are skipped."""
    skipped_path = when(col("status") != "loaded", col("file_path"))
    observation = Observation()
    batches = materialize(
        parse_files(read_files(spark, bronze_dir, datasets, ".json")).observe(
            observation,
            count(skipped_path).alias("files"),
            F.min(skipped_path).alias("example"),
        )
    )
    if observation.get["files"]:
        log.warning(
            "Skipped %(files)d malformed or non-array bronze files, such as %(example)s",
            observation.get,
        )
    return batches


def batch_elements(
    batches: DataFrame, datasets: Sequence[str] = DATASETS, *passthrough_cols: str
) -> DataFrame:
    """Explode parsed files into one row per array element, with its file_path, dataset, pos and raw JSON."""
    filtered = batches.filter(col("dataset").isin(*datasets))
    return filtered.select(
        "file_path",
        *passthrough_cols,
        "dataset",
        posexplode("elements").alias("pos", "element"),
    )


def parse_batch_records(
    batches: DataFrame, dataset: str, *passthrough_cols: str
) -> DataFrame:
    """Parse a dataset into typed records with their source file and position. Null elements yield all-null fields."""
    record = from_json("element", RECORD_SCHEMAS[dataset])
    return batch_elements(batches, [dataset], *passthrough_cols).select(
        "file_path",
        "pos",
        *passthrough_cols,
        "dataset",
        isnull("element").alias("is_null"),
        inline(array(record)),
    )


def build_batch_files(
    records: DataFrame, record_count: int, dataset: str, cycle_at: datetime
) -> DataFrame:
    """Serialize `record_count` records with distinct IDs into (file_path, body) batches of bounded size.

    File names include a content hash, so rerunning a cycle overwrites only its own files.
    """
    bucket = pmod(xxhash64("id"), max(1, math.ceil(record_count / RECORDS_PER_BATCH)))
    record_json = to_json(struct(*records.columns), {"ignoreNullFields": "false"})
    body = concat(
        lit("["), array_join(sort_array(collect_list(record_json)), ",\n"), lit("]")
    )
    prefix = f"{dataset}/{cycle_at:%Y-%m-%d}/cycle_{cycle_at:%Y%m%dT%H%M%S}Z_"
    bodies = records.groupBy(bucket).agg(body.alias("body"))
    return bodies.select(
        concat(lit(prefix), md5("body"), lit(".json")).alias("file_path"), "body"
    )


def landing_order() -> list[Column]:
    """Return sort keys for bronze records: external files first, by path, then ingestion cycles chronologically."""
    cycle_timestamp = regexp_extract(
        "file_path", r"/cycle_(\d{8}T\d{6})Z_[0-9a-f]{32}\.json$", 1
    )
    return [cycle_timestamp, col("file_path"), col("pos")]
