"""Validate tables against their data contracts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    lit,
)

from tunelake.functions.scalars import nan_to_null
from tunelake.functions.times import hours_between, timestamp_literal
from tunelake.operators.quality import (
    DataQualityError,
    get_quality_issues,
    build_quality_metrics,
)
from tunelake.operators.silver import CLEANERS, deduplicate_valid_records
from tunelake.registry import Contract, Field

MAX_REPORTED_EXAMPLES = 10


class ContractError(DataQualityError):
    """Raised when a table violates its data contract."""


@dataclass(frozen=True)
class ValidationResult:
    row_count: int
    invalid_rows: int
    issues: list[str]


def _violated_rule_sql(field: Field) -> str:
    """Build a SQL expression returning the name of the rule a value violates, or null. NaN is treated as null."""
    value = f"nanvl({field.name}, NULL)" if field.data_type == "double" else field.name
    rules = [
        (field.required, f"WHEN {value} IS NULL THEN 'required'"),
        (field.low is not None, f"WHEN {value} < {field.low} THEN 'range'"),
        (field.high is not None, f"WHEN {value} > {field.high} THEN 'range'"),
    ]
    return f"CASE {' '.join(rule for applies, rule in rules if applies)} END"


def _cell_check_sql(field: Field) -> str:
    numeric_value = (
        "double(NULL)" if field.data_type == "string" else f"double({field.name})"
    )
    return f"struct('{field.name}' AS column_name, {_violated_rule_sql(field)} AS rule, {numeric_value} AS bad_value)"


def _get_constrained_fields(df: DataFrame, contract: Contract) -> list[Field]:
    """Return the required or range-constrained fields that are present in `df` with the expected type."""
    actual_types = dict(df.dtypes)
    constrained = [
        field
        for field in contract.fields
        if field.required or (field.low, field.high) != (None, None)
    ]
    return [
        field
        for field in constrained
        if actual_types.get(field.name) == field.data_type
    ]


def is_invalid(df: DataFrame, contract: Contract) -> Column:
    rules = ", ".join(
        ["NULL", *map(_violated_rule_sql, _get_constrained_fields(df, contract))]
    )
    return expr(f"coalesce({rules}) IS NOT NULL")


def get_schema_issues(df: DataFrame, contract: Contract) -> list[str]:
    """List unexpected columns, missing required columns and type mismatches without reading any data."""
    actual = dict(df.dtypes)
    expected = {field.name: field.data_type for field in contract.fields}
    return [
        *(f"unexpected column {name}" for name in actual if name not in expected),
        *(f"missing column {name}" for name in contract.required if name not in actual),
        *(
            f"{name} is {actual[name]}, not {dtype}"
            for name, dtype in expected.items()
            if actual.get(name, dtype) != dtype
        ),
    ]


def find_violations(df: DataFrame, contract: Contract) -> DataFrame:
    """Return one row per value that violates a rule. Raise `ContractError` on a schema mismatch."""
    if issues := get_schema_issues(df, contract):
        raise ContractError(format_contract_error(contract, issues))
    cell_checks = inline(
        expr(
            f"array({', '.join(map(_cell_check_sql, _get_constrained_fields(df, contract)))})"
        )
    )
    return (
        df.select(
            lit(contract.dataset).alias("dataset"),
            col(contract.key).alias("id"),
            cell_checks,
        )
        .filter(isnotnull("rule"))
        .withColumn("bad_value", nan_to_null("bad_value"))
    )


def violation_sources(raw_df: DataFrame, contract: Contract) -> DataFrame:
    """Count a silver table's violations by bronze source file, column and rule, with the position of the first."""
    lineage = deduplicate_valid_records(raw_df, contract.name).select(
        "id", "file_path", "pos", "landed_at"
    )
    return (
        find_violations(CLEANERS[contract.name](raw_df), contract)
        .join(lineage, "id")
        .groupBy("dataset", "file_path", "column_name", "rule")
        .agg(
            count("*").alias("records"),
            F.min("pos").alias("first_pos"),
            F.min("landed_at").alias("landed_at"),
        )
    )


def validate_contract(df: DataFrame, contract: Contract) -> ValidationResult:
    """Run the quality and contract checks in one pass, fetching example violations only if rows are invalid."""
    invalid_count = count_if(is_invalid(df, contract)).alias("invalid_rows")
    metrics = df.agg(
        *build_quality_metrics(df, contract.required, [contract.key]), invalid_count
    ).first()
    schema_issues = get_schema_issues(df, contract)
    issues = schema_issues + get_quality_issues(metrics)
    if metrics.invalid_rows:
        issues.append(f"{metrics.invalid_rows} of {metrics.row_count} rows invalid")
    if metrics.invalid_rows and not schema_issues:
        examples = (
            find_violations(df, contract)
            .orderBy("id", "column_name")
            .take(MAX_REPORTED_EXAMPLES)
        )
        issues += [
            f"{row.id}: {row.column_name}={row.bad_value} breaks rule {row.rule}"
            for row in examples
        ]
    return ValidationResult(metrics.row_count, metrics.invalid_rows, issues)


def format_contract_error(contract: Contract, issues: list[str]) -> str:
    return f"{contract.dataset} breaks contract {contract.version} (owner: {contract.owner}): {'; '.join(issues)}"


def enforce_contract(df: DataFrame, contract: Contract) -> DataFrame:
    """Return `df` if it satisfies the contract; otherwise raise a `ContractError` listing every issue."""
    if issues := validate_contract(df, contract).issues:
        raise ContractError(format_contract_error(contract, issues))
    return df


def contract_status(
    df: DataFrame, raw_df: DataFrame, contract: Contract, as_of: datetime
) -> DataFrame:
    """Return a one-row summary of a table's validity and the freshness of its raw data at `as_of`."""
    as_of_ts = timestamp_literal(as_of)
    invalid_flags = df.select(is_invalid(df, contract).alias("invalid"))
    landing_times = raw_df.select("landed_at").filter(col("landed_at") <= as_of_ts)
    is_schema_valid = lit(not get_schema_issues(df, contract))
    return (
        invalid_flags.unionByName(landing_times, allowMissingColumns=True)
        .agg(
            lit(contract.dataset).alias("dataset"),
            lit(contract.version).alias("version"),
            count("invalid").alias("row_count"),
            count_if("invalid").alias("invalid_rows"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .withColumn("staleness_hours", hours_between(col("last_landed_at"), as_of_ts))
        .withColumn(
            "fresh",
            coalesce(
                col("staleness_hours") <= contract.max_staleness_hours, lit(False)
            ),
        )
        .withColumn(
            "passed",
            expr("fresh AND row_count > 0 AND invalid_rows = 0") & is_schema_valid,
        )
    )


def assert_contract_status(status: DataFrame) -> None:
    """Raise `ContractError` if any dataset's contract status row reports a failure."""
    failures = [
        f"{row.dataset} breaks contract {row.version}: {row.invalid_rows} of {row.row_count} rows invalid, "
        f"last landed {row.last_landed_at}"
        for row in status.filter("NOT passed").collect()
    ]
    if failures:
        raise ContractError("; ".join(failures))
