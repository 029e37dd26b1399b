"""Vector arithmetic on short numeric arrays, such as a wiki's 24 hourly counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(vector: Column | str) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x)


def dot(left: Column | str, right: Column | str) -> Column:
    return total(F.zip_with(left, right, lambda a, b: a * b))


def distance(left: Column | str, right: Column | str) -> Column:
    return F.sqrt(total(F.zip_with(left, right, lambda a, b: (a - b) * (a - b))))


def vector_sum(vector: Column, size: int) -> Column:
    """Aggregate arrays into their element-wise sum."""
    return F.array(*(F.sum(vector[i]) for i in range(size)))


def scattered(index_column: str, value_column: str, size: int) -> Column:
    """Aggregate (index, value) rows into a dense, zero-filled array. Indices must be unique."""
    values_by_index = F.map_from_entries(
        F.collect_list(F.struct(index_column, value_column))
    )
    return F.transform(
        F.sequence(F.lit(0), F.lit(size - 1)),
        lambda i: F.coalesce(values_by_index[i], F.lit(0)),
    )
