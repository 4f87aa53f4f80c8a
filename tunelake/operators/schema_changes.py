"""Schema drift detection for raw records and output tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    map_from_arrays,
    map_zip_with,
    shiftright,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tunelake.operators.ranking import keep_last, with_previous_value
from tunelake.registry import CONTRACTS
from tunelake.session import materialize, create_small_df
from tunelake.sources.inputs import RECORD_SCHEMAS

_FIELDS_TYPE = "array<struct<name string, data_type string, required boolean>>"
# Attempts for the same task and date are compared in blocks of 2 ** 20 consecutive IDs.
_BLOCK_BITS = 20


def detect_raw_field_drift(elements: DataFrame) -> DataFrame:
    """Classify each dataset's top-level JSON fields as unexpected, absent, partial or complete."""
    expected_fields = create_small_df(
        elements.sparkSession,
        [
            (dataset, name, True)
            for dataset, ddl in RECORD_SCHEMAS.items()
            for name in StructType.fromDDL(ddl).names
        ],
        "dataset string, field_name string, expected boolean",
    )
    # Append a null field name to each record so the same aggregation also yields the total record count.
    field_names = array_append(json_object_keys("element"), lit(None).cast("string"))
    field_counts = materialize(
        elements.filter(isnotnull("element"))
        .select("dataset", "file_path", explode(field_names).alias("field_name"))
        .groupBy("dataset", "field_name")
        .agg(count("*").alias("occurrences"), F.min("file_path").alias("first_file"))
    )
    record_counts = field_counts.filter(isnull("field_name")).select(
        "dataset", col("occurrences").alias("records")
    )
    status = (
        when(isnull("expected"), "unexpected")
        .when(isnull("occurrences"), "absent")
        .when(col("occurrences") == col("records"), "complete")
        .otherwise("partial")
    )
    records_with_field = coalesce("occurrences", lit(0)).alias("records_with_field")
    return (
        field_counts.filter(isnotnull("field_name"))
        .join(expected_fields, ["dataset", "field_name"], "full")
        .join(record_counts, "dataset")
        .select(
            "dataset",
            "field_name",
            status.alias("status"),
            "records",
            records_with_field,
            "first_file",
        )
    )


def _fields_by_name(fields_col: str) -> Column:
    """Convert a field array to a map keyed by name, skipping null names and keeping the first of any duplicates."""
    names = col(fields_col)["name"]
    unique_fields = F.filter(
        fields_col,
        lambda field, index: array_position(names, field["name"]) == index + 1,
    )
    return map_from_arrays(unique_fields["name"], unique_fields)


def _align_fields(df: DataFrame, old_col: str, new_col: str) -> DataFrame:
    """Explode two field arrays into one row per `field_name`, with its `old` and `new` definitions."""
    pairs = map_zip_with(
        _fields_by_name(old_col),
        _fields_by_name(new_col),
        lambda _, old, new: struct(old.alias("old"), new.alias("new")),
    )
    passthrough_cols = [name for name in df.columns if name not in (old_col, new_col)]
    return df.select(
        *passthrough_cols, explode(pairs).alias("field_name", "pair")
    ).select(*passthrough_cols, "field_name", "pair.*")


def _schema_change_type() -> Column:
    type_changed = ~col("old.data_type").eqNullSafe(col("new.data_type"))
    return (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(type_changed, "retyped")
    )


def _get_output_schemas(runs: DataFrame) -> DataFrame:
    runs_with_schema = runs.filter(
        (col("run_state") == "success") & isnotnull("output_fields")
    )
    return runs_with_schema.select(
        "attempt_id", "workspace_id", "task_name", "logical_date", "output_fields"
    )


def detect_registry_drift(runs: DataFrame) -> DataFrame:
    """Return the fields where a workspace's latest silver or gold table differs from its registered schema."""
    schemas = {
        contract.task_name: [
            (field.name, field.data_type, field.required) for field in contract.fields
        ]
        for contract in CONTRACTS.values()
    }
    registered_schemas = create_small_df(
        runs.sparkSession,
        schemas.items(),
        f"task_name string, registered {_FIELDS_TYPE}",
    )
    output_schemas = _get_output_schemas(runs).filter(col("task_name").isin(*schemas))
    latest_schemas = keep_last(
        output_schemas, ["workspace_id", "task_name"], ["logical_date", "attempt_id"]
    )
    fields = _align_fields(
        latest_schemas.join(broadcast(registered_schemas), "task_name"),
        "registered",
        "output_fields",
    )
    return fields.select(
        "workspace_id",
        "task_name",
        "field_name",
        _schema_change_type().alias("change_type"),
        col("old.data_type").alias("registered_type"),
        col("new.data_type").alias("reported_type"),
    ).filter(isnotnull("change_type"))


def build_schema_changelog(runs: DataFrame) -> DataFrame:
    """Return field changes between a task's consecutive runs. All are breaking except adding an optional field."""
    block = struct("logical_date", shiftright("attempt_id", _BLOCK_BITS).alias("ids"))
    order = ["logical_date", "attempt_id"]
    history = with_previous_value(
        _get_output_schemas(runs),
        ["workspace_id", "task_name"],
        block,
        order,
        "output_fields",
    )
    fields = _align_fields(
        history.filter(col("previous") != col("output_fields")),
        "previous",
        "output_fields",
    )
    was_required, is_required = (
        coalesce(f"{side}.required", lit(False)) for side in ("old", "new")
    )
    change_type = (
        _schema_change_type()
        .when(is_required & ~was_required, "made_required")
        .when(was_required & ~is_required, "made_optional")
    )
    return fields.select(
        "attempt_id",
        "field_name",
        "workspace_id",
        "task_name",
        "logical_date",
        change_type.alias("change_type"),
        col("old.data_type").alias("old_type"),
        col("new.data_type").alias("new_type"),
        (isnotnull("old") | is_required).alias("breaking"),
    ).filter(isnotnull("change_type"))
