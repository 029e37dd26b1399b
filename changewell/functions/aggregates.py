"""Aggregation helpers shared across jobs."""

from collections.abc import Mapping

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def approx_quantiles(
    column: str, quantiles: Mapping[str, float], accuracy: int
) -> list[Column]:
    """Return named approximate quantiles from a single sketch. Each is a value that occurs in the group."""
    estimates = F.percentile_approx(column, list(quantiles.values()), accuracy)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def share_of_group_total(column: str, *keys: str) -> Column:
    """Return a row's share of its group's total, or null if the total is zero. Intended for pre-aggregated rows."""
    return F.try_divide(column, F.sum(column).over(Window.partitionBy(*keys)))


def to_decimal(count: Column | str) -> Column:
    """Cast a count to decimal to avoid overflow and precision loss in squares and products."""
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(38, 0)")
