"""Writers for final results. A rerun overwrites previous output but never unrelated data."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws

from starweave import filesystem
from starweave.schema import BUSINESS_PAIR_KEYS, PAIR_KEYS

# Marker file that distinguishes an output from other data, such as an input passed by mistake.
OUTPUT_MARKER = "_STARWEAVE"

# File name prefixes allowed in an output directory: data files, Spark metadata and the marker.
OUTPUT_PREFIXES = ("part-", "_SUCCESS", "_temporary", "spark-staging", OUTPUT_MARKER)

# An overwrite temporarily deletes the marker, so a sidecar file holds this status during the write.
WRITING = "writing"

CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Match the input format: write ids verbatim, with no special handling of quotes or a leading #.
UNQUOTED_OPTIONS = {"quote": "", "emptyValue": "", "comment": ","}

# If any id contains one of these characters, the output needs quoting and follows RFC 4180.
NEEDS_QUOTES_PATTERN = r"[,\r\n\x00]"
QUOTED_OPTIONS = {"escape": '"'}


def _marker_path(path: str) -> str:
    parent, name = posixpath.split(path.rstrip("/"))
    return posixpath.join(parent, f".{name}{OUTPUT_MARKER}")


def _check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise unless ``path`` is unused or contains only a previous output, complete or partial."""
    file_names = filesystem.list_names(spark, path)
    sidecar_path = _marker_path(path)
    is_managed_output = OUTPUT_MARKER in file_names or (
        filesystem.exists(spark, sidecar_path)
        and filesystem.read_text(spark, sidecar_path) == WRITING
    )
    for name in file_names:
        if not (
            is_managed_output and name.removeprefix(".").startswith(OUTPUT_PREFIXES)
        ):
            raise FileExistsError(
                f"{path} holds {name}, which is not an earlier output"
            )


def _overwrite_output(
    df: DataFrame, path: str, file_format: str, **options: str
) -> None:
    spark = df.sparkSession
    _check_replaceable(spark, path)
    # Alternate marker and sidecar writes so that at least one of them is always valid.
    filesystem.write_text(spark, f"{path}/{OUTPUT_MARKER}", "")
    filesystem.write_text(spark, _marker_path(path), WRITING)
    df.write.save(path, file_format, mode="overwrite", **options)
    filesystem.write_text(spark, f"{path}/{OUTPUT_MARKER}", "")
    filesystem.write_text(spark, _marker_path(path), "")


def _needs_quotes(df: DataFrame, id_cols: list[str]) -> bool:
    return not df.filter(concat_ws("", *id_cols).rlike(NEEDS_QUOTES_PATTERN)).isEmpty()


def _write_csv(df: DataFrame, path: str, quoted: bool) -> None:
    _overwrite_output(
        df,
        path,
        "csv",
        **CSV_OPTIONS,
        **(QUOTED_OPTIONS if quoted else UNQUOTED_OPTIONS),
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and return a DataFrame backed by the written files."""
    _overwrite_output(df, path, "parquet")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_predictions(predictions_df: DataFrame, path: str) -> bool:
    """Write CSV files of ``user_id,business_id,prediction``; return whether they use quoting."""
    quoted = _needs_quotes(predictions_df, PAIR_KEYS)
    _write_csv(predictions_df.select(*PAIR_KEYS, "prediction"), path, quoted)
    return quoted


def write_similar_pairs(pairs_df: DataFrame, path: str) -> bool:
    """Write ``business_id1,business_id2,similarity`` as CSV, globally sorted across part files.

    Returns whether the files use quoting.
    """
    quoted = _needs_quotes(pairs_df, BUSINESS_PAIR_KEYS)
    _write_csv(
        pairs_df.select(*BUSINESS_PAIR_KEYS, "similarity").orderBy(*BUSINESS_PAIR_KEYS),
        path,
        quoted,
    )
    return quoted
