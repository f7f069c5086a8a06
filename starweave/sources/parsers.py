"""Parsers for raw input lines. Every line is retained and tagged with a validation ``status``.

Each parser takes ``line_no, file_name, line`` and adds the status and the typed fields, which are
null unless the status is ``ok``. The raw text is kept only for lines that are not ``ok``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    split,
    when,
    xxhash64,
)

from starweave.functions.validity import is_finite, parse_number
from starweave.schema import Side
from starweave.sources.lines import mark_headers

OK = "ok"
HEADER = "header"

QUARANTINE_SCHEMA = "line_no bigint, file_name string, reason string, line string"

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _classify_lines(
    lines: DataFrame, status_expr: Column, fields: dict[str, Column]
) -> DataFrame:
    is_ok = col("status") == OK
    return lines.withColumn("status", status_expr.otherwise(OK)).select(
        "line_no",
        "file_name",
        "status",
        *(when(is_ok, value).alias(name) for name, value in fields.items()),
        when(~is_ok, col("line")).alias("line"),
    )


def get_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return ``line_no`` and the parsed fields of the lines with status ``ok``."""
    return parsed_df.filter(col("status") == OK).drop("file_name", "status", "line")


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines, excluding headers, with the columns of ``QUARANTINE_SCHEMA``."""
    invalid_df = parsed_df.filter(~col("status").isin(OK, HEADER))
    return invalid_df.select(
        "line_no", "file_name", col("status").alias("reason"), "line"
    )


def _split_csv(
    lines: DataFrame, n_fields: int
) -> tuple[DataFrame, Column, dict[str, Column]]:
    """Split unquoted CSV lines that begin with a user id and a business id.

    Returns the split lines, their status expression and the id columns.
    """
    split_df = mark_headers(lines, ["line"]).withColumn(
        "fields", split("line", ",", n_fields + 1)
    )
    user_id = get("fields", 0)
    business_id = get("fields", 1)
    status_expr = (
        when(col("is_header"), HEADER)
        .when(size("fields") < n_fields, "short")
        .when((user_id == "") | (business_id == ""), "missing_id")
    )
    return split_df, status_expr, {"user_id": user_id, "business_id": business_id}


def parse_request_lines(lines: DataFrame) -> DataFrame:
    """``user,business`` lines: ``ok``, ``header``, ``short`` or ``missing_id``."""
    return _classify_lines(*_split_csv(lines, 2))


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """``user,business,stars`` lines: as for requests, or ``bad_stars`` without a finite number."""
    split_df, status_expr, id_cols = _split_csv(lines, 3)
    return _classify_lines(
        split_df.withColumn("stars", parse_number(get("fields", 2))),
        status_expr.when(col("stars").isNull(), "bad_stars"),
        {**id_cols, "stars": col("stars")},
    )


def _with_json_record(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``record``: the keys as variants, or null unless the line is exactly one JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the line is wrapped
    in an array and followed by a sentinel element holding the line's checksum. The sentinel only
    parses as the second element if the line has no trailing content.
    """
    checksum = xxhash64("line")
    json_array = concat(lit("["), "line", lit(',{"_checksum":'), checksum, lit("}]"))
    fields_ddl = ", ".join(f"{key} variant" for key in [*keys, "_checksum"])
    parsed_df = lines.withColumn(
        "elements",
        from_json(json_array, f"array<struct<{fields_ddl}>>", STRICT_JSON_OPTIONS),
    )
    checksum_matches = get("elements", 1)["_checksum"].try_cast("bigint") == checksum
    return parsed_df.withColumn("record", when(checksum_matches, get("elements", 0)))


def _json_value(key: str, type_pattern: str, cast_type: str) -> Column:
    value = col("record")[key]
    return when(
        schema_of_variant(value).rlike(f"^({type_pattern})"), value.try_cast(cast_type)
    )


def parse_profile_lines(lines: DataFrame, side: Side) -> DataFrame:
    """Parse JSON profiles. Status is ``ok``, ``malformed``, ``missing_id`` or ``bad_value``."""
    fields = {name: col(name) for name in (side.id, "review_count", side.profile_stars)}
    profile_id, review_count, stars = fields.values()
    status_expr = (
        when(col("record").isNull(), "malformed")
        .when(profile_id.isNull(), "missing_id")
        .when(review_count.isNull() | stars.isNull(), "bad_value")
    )
    return _classify_lines(with_profile_fields(lines, side), status_expr, fields)


def with_profile_fields(lines: DataFrame, side: Side) -> DataFrame:
    """Parse each JSON ``line`` into ``record`` and add the three profile fields, null if invalid.

    The id must be a non-empty string, the review count a 64-bit integer and the average rating a
    finite number, all at the top level. For duplicate keys, the last value is used.
    """
    typed_cols = {
        side.id: _json_value(side.id, "STRING", "string"),
        "review_count": _json_value("review_count", "BIGINT", "bigint"),
        side.profile_stars: _json_value(
            side.profile_stars, "BIGINT|DECIMAL|DOUBLE", "double"
        ),
    }
    profile_id = col(side.id)
    stars = col(side.profile_stars)
    valid_cols = {
        side.id: when(profile_id != "", profile_id),
        side.profile_stars: when(is_finite(stars), stars),
    }
    return (
        _with_json_record(lines, list(typed_cols))
        .withColumns(typed_cols)
        .withColumns(valid_cols)
    )
