"""Split captured server-sent event (SSE) text into frames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewell.operators.ordered import OrderedRows

FRAME_POSITION = ("capture_id", "frame_no")


def split_frames(captures: DataFrame) -> DataFrame:
    """Return one row per frame that has a ``data:`` line, with its text and its position in the capture.

    Only CRLF, LF and CR are line terminators. A frame ends at an empty line or the end of the body, so a
    frame truncated by a dropped connection is still included.
    """
    line_feed = F.lit("\n")
    body = F.replace(
        F.replace("body", F.lit("\r\n"), line_feed), F.lit("\r"), line_feed
    )
    frames = F.filter(
        F.split(body, "\n\n"),
        lambda text: text.startswith("data:") | text.contains("\ndata:"),
    )
    numbered = captures.select(
        "capture_id", F.posexplode(frames).alias("place", "frame")
    )
    return numbered.select(
        "capture_id", (F.col("place") + 1).alias("frame_no"), "frame"
    )


def join_lines(lines: DataFrame) -> DataFrame:
    """Assemble lines into frames, matching :func:`split_frames` for captures too large to load as a single value.

    Each input row has a ``line``, its ``capture_id`` and the starting byte offset of its file ``split``. The lines
    of a split must be in one partition and in order, as produced by a file scan.
    """
    line = F.col("line")
    order_cols = ["split", "line_no"]
    has_data = line.startswith("data:")
    relevant_lines = lines.filter((line == "") | has_data | line.startswith("id:"))
    frames = (
        OrderedRows.of(
            relevant_lines.withColumn("line_no", F.monotonically_increasing_id()),
            ["capture_id"],
            order_cols,
        )
        .with_running_sums(empty_lines=(line == "").cast("int"))
        .rows.groupBy("capture_id", "empty_lines")
        .agg(
            F.sort_array(F.collect_list(F.struct(*order_cols, line))).alias("lines"),
            F.bool_or(has_data).alias("has_data"),
        )
        .filter("has_data")
        .select(
            "capture_id", "empty_lines", F.array_join("lines.line", "\n").alias("frame")
        )
    )
    numbered = OrderedRows.of(frames, ["capture_id"], ["empty_lines"]).with_row_number(
        "frame_no"
    )
    return numbered.rows.select(*FRAME_POSITION, "frame")


def extract_payloads(frames: DataFrame) -> DataFrame:
    """Parse each frame into ``frame_id`` (its last ``id:`` value) and ``payload`` (``data:`` values joined by LF)."""
    return frames.select(
        *FRAME_POSITION,
        F.try_element_at(_line_values("id"), F.lit(-1)).alias("frame_id"),
        F.array_join(_line_values("data"), "\n").alias("payload"),
    )


def _line_values(field: str) -> Column:
    """Extract the frame's values for ``field``, stripping one optional space after the colon."""
    lines = F.filter(F.split("frame", "\n"), lambda line: line.startswith(f"{field}:"))
    return F.transform(lines, lambda line: F.regexp_replace(line, rf"\A{field}: ?", ""))
