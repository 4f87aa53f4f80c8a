"""Vector arithmetic on `array<double>` columns of a known dimension.

The expressions are unrolled because higher-order array functions do not support whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, sqrt


def dot(left: str, right: str, dim: int) -> Column:
    return expr(" + ".join(f"{left}[{i}] * {right}[{i}]" for i in range(dim)))


def l2_norm(col_name: str, dim: int) -> Column:
    return sqrt(dot(col_name, col_name, dim))


def vector_sum(col_name: str, dim: int) -> Column:
    """Return the element-wise sum over a group."""
    return expr(f"array({', '.join(f'sum({col_name}[{i}])' for i in range(dim))})")


def vector_max(col_name: str, dim: int) -> Column:
    """Return the element-wise maximum over a group."""
    return expr(f"array({', '.join(f'max({col_name}[{i}])' for i in range(dim))})")


def vector_mean(col_name: str, dim: int) -> Column:
    """Return the element-wise mean over a group."""
    return expr(
        f"array({', '.join(f'sum({col_name}[{i}]) / count(*)' for i in range(dim))})"
    )
