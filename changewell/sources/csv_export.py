"""Sorted CSV exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from changewell.layouts import TableLayout
from changewell.sources.files import check_safe_to_overwrite

# Write strings verbatim, doubling quotes per RFC 4180. Spark trims whitespace by default,
# which would make the wikis " a" and "a" indistinguishable.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}


def export_csv(
    df: DataFrame, path: str, sort_cols: Sequence[str], single_file: bool = True
) -> None:
    """Write ``df`` as sorted CSV with a header, overwriting any previous export in the directory.

    By default one task writes a single file, which suits aggregates. With ``single_file=False`` the executors
    write in parallel, and reading the part files in name order preserves the sort order.
    """
    check_safe_to_overwrite(df.sparkSession, path, "csv")
    sorted_df = (
        df.repartition(1).sortWithinPartitions(*sort_cols)
        if single_file
        else df.orderBy(*sort_cols)
    )
    sorted_df.write.options(**CSV_OPTIONS).csv(path, mode="overwrite")


def read_csv(spark: SparkSession, path: str, layout: TableLayout) -> DataFrame:
    """Read a CSV export. Spark reads empty strings as null, so they are restored in the non-nullable key columns."""
    df = spark.read.options(**CSV_OPTIONS).csv(path, layout.ddl)
    return df.fillna("", subset=list(layout.key))
