"""Line numbering and header detection for text files read in parallel input splits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id, struct

from starweave.plans.joins import lookup
from starweave.plans.ordering import with_sum_before
from starweave.plans.scratch import materialize

_SPLIT_KEYS = ["file_name", "split_start"]


def with_input_split(df: DataFrame) -> DataFrame:
    """Add each record's source file and split offset to a batch or streaming file scan."""
    return df.select(
        "*",
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
    )


def number_lines(df: DataFrame) -> DataFrame:
    """Add a global, 1-based ``line_no`` to ``with_input_split`` output, ordering files by name.

    Many operators give precedence to later lines, so the numbering must not depend on how the
    files were split. ``first_line_no`` is the ``line_no`` of the first line in the record's file.
    """
    indexed_df = materialize(df.withColumn("row_id", monotonically_increasing_id()))
    data_cols = [name for name in df.columns if name not in _SPLIT_KEYS]
    joined_df = lookup(indexed_df, _split_offsets(indexed_df), _SPLIT_KEYS)
    return joined_df.selectExpr(
        "row_id + shift AS line_no", "file_name", *data_cols, "first_line_no"
    )


def _split_offsets(indexed_df: DataFrame) -> DataFrame:
    """Compute the offset (``shift``) that maps each split's consecutive row ids to line numbers."""
    splits_df = indexed_df.groupBy(*_SPLIT_KEYS).agg(
        F.min("row_id").alias("first_row_id"),
        count("*").alias("n_lines"),
        lit(0).alias("all"),
    )
    start_line_no = col("sum_before") + 1
    return materialize(
        with_sum_before(splits_df, "all", _SPLIT_KEYS, "n_lines").select(
            *_SPLIT_KEYS,
            (start_line_no - col("first_row_id")).alias("shift"),
            F.min(start_line_no)
            .over(Window.partitionBy("file_name"))
            .alias("first_line_no"),
        )
    )


def mark_headers(lines: DataFrame, data_cols: list[str]) -> DataFrame:
    """Add ``is_header``, which is true where ``data_cols`` match the first line of the same file.

    Joining on both file name and content keeps a large file from becoming a hot join key.
    """
    lines = lines.withColumn("content", struct(*data_cols))
    headers_df = _first_lines(lines).select(
        "file_name", "content", lit(True).alias("is_header")
    )
    joined_df = lookup(lines, materialize(headers_df), ["file_name", "content"])
    return joined_df.withColumn("is_header", col("is_header").isNotNull()).drop(
        "content"
    )


def _first_lines(lines: DataFrame) -> DataFrame:
    if "first_line_no" in lines.columns:
        return lines.filter("line_no = first_line_no")
    file_starts_df = lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    return lookup(
        lines, materialize(file_starts_df.select("line_no")), "line_no", "left_semi"
    )
