"""Column expressions for cleaning and scaling scalar values."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    lit,
    log,
    nanvl,
    pi,
    pmod,
    sqrt,
    substring_index,
    try_divide,
    when,
    xxhash64,
)


def has_text(column: Column | str) -> Column:
    """Return true where the value is neither null nor empty."""
    return coalesce(column, lit("")) != ""


def nan_to_null(column: Column | str) -> Column:
    return nanvl(column, lit(None).cast("double"))


def is_missing(df: DataFrame, col_name: str) -> Column:
    """Return true where the value is null, or NaN in a floating-point column."""
    is_float = df.schema[col_name].dataType.typeName() in ("double", "float")
    return (nan_to_null(col_name) if is_float else col(col_name)).isNull()


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def sum_of(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms, lit(0))


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(column), lit(0))


def clip_unit(value: Column) -> Column:
    """Clip to [0, 1]. Preserves nulls, which `least` and `greatest` alone would not."""
    return when(value < 0, 0.0).when(value > 1, 1.0).otherwise(value)


def normalize_range(value: Column, low: float, high: float) -> Column:
    """Rescale [low, high] to [0, 1], clipping out-of-range values."""
    return clip_unit((value - low) / (high - low))


def min_max_scale(
    value: Column, min_value: Column, max_value: Column, tolerance: float = 0.0
) -> Column:
    """Min-max scale to [0, 1], returning 0 where the range is at most `tolerance`."""
    value_range = max_value - min_value
    return when(
        value_range > tolerance, clip_unit(try_divide(value - min_value, value_range))
    ).otherwise(0.0)


def last_path_segment(url: Column | str) -> Column:
    """Return the text after the last slash, or the whole string if it has no slash."""
    return substring_index(url, "/", -1)


def gaussian_noise(seed: int, *keys: Column) -> Column:
    """Return a standard normal sample (Box-Muller) determined by the seed and keys, independent of partitioning."""
    num_steps = 1 << 52
    u1, u2 = (
        (pmod(xxhash64(lit(seed), lit(draw), *keys), num_steps) + 0.5) / num_steps
        for draw in (0, 1)
    )
    return sqrt(-2 * log(u1)) * cos(2 * pi() * u2)
