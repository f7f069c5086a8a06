"""DuckDB reference SQL for the ingestion queries."""

from starweave.queries.common_sql import CURRENT_PROFILES, LATEST_RATINGS, VALID_RATINGS


def _split_lines(table: str) -> str:
    return f"""
    SELECT *, string_split(line, ',') AS fields,
           line = first(line) OVER (PARTITION BY file_name ORDER BY line_no) AS is_header
    FROM {table}"""


def _parsed_profile_lines(table: str, id_key: str, stars_key: str) -> str:
    """Build SQL to parse profiles. Assumes no duplicate JSON keys, as DuckDB keeps the first."""
    return f"""
WITH documents AS (
    SELECT *, CASE WHEN json_valid(line) THEN line END AS doc FROM {table}
), classified AS (
    SELECT *, CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN json_type(doc, '$.{id_key}') IS DISTINCT FROM 'VARCHAR'
            OR json_extract_string(doc, '$.{id_key}') = '' THEN 'missing_id'
        WHEN json_type(doc, '$.review_count') IN ('BIGINT', 'UBIGINT')
            AND try_cast(json_extract_string(doc, '$.review_count') AS BIGINT) IS NOT NULL
            AND json_type(doc, '$.{stars_key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            AND isfinite(try_cast(json_extract_string(doc, '$.{stars_key}') AS DOUBLE)) THEN 'ok'
        ELSE 'bad_value' END AS status,
        CASE WHEN status = 'ok' THEN doc END AS good
    FROM documents
)
SELECT line_no, file_name, status,
       json_extract_string(good, '$.{id_key}') AS {id_key},
       json_extract_string(good, '$.review_count')::BIGINT AS review_count,
       json_extract_string(good, '$.{stars_key}')::DOUBLE AS {stars_key}
FROM classified"""


PARSED_RATING_LINES = rf"""
SELECT line_no, file_name,
       CASE WHEN is_header THEN 'header'
            WHEN len(fields) < 3 THEN 'short'
            WHEN fields[1] = '' OR fields[2] = '' THEN 'missing_id'
            WHEN regexp_full_match(fields[3], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(trim(fields[3]) AS DOUBLE)) THEN 'ok'
            ELSE 'bad_stars' END AS status,
       CASE WHEN status = 'ok' THEN fields[1] END AS user_id,
       CASE WHEN status = 'ok' THEN fields[2] END AS business_id,
       CASE WHEN status = 'ok' THEN try_cast(trim(fields[3]) AS DOUBLE) END AS stars
FROM ({_split_lines("rating_lines")})"""

PARSED_REQUEST_LINES = f"""
SELECT line_no, file_name,
       CASE WHEN is_header THEN 'header'
            WHEN len(fields) < 2 THEN 'short'
            WHEN fields[1] = '' OR fields[2] = '' THEN 'missing_id'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN fields[1] END AS user_id,
       CASE WHEN status = 'ok' THEN fields[2] END AS business_id
FROM ({_split_lines("pair_lines")})"""

PARSED_USER_LINES = _parsed_profile_lines("user_lines", "user_id", "average_stars")

PARSED_BUSINESS_LINES = _parsed_profile_lines("business_lines", "business_id", "stars")

MERGED_RATINGS = f"""
WITH {VALID_RATINGS}, {LATEST_RATINGS}, changes AS (
    SELECT user_id, business_id, arg_max(stars, line_no) AS stars
    FROM ({PARSED_RATING_LINES}) WHERE status = 'ok' GROUP BY ALL
)
SELECT user_id, business_id, coalesce(c.stars, l.stars) AS stars, l.stars AS old_stars,
       CASE WHEN l.stars IS NULL THEN 'inserted'
            WHEN c.stars <> l.stars THEN 'updated'
            ELSE 'unchanged' END AS action
FROM latest l FULL JOIN changes c USING (user_id, business_id)"""

MERGED_PROFILES = f"""
WITH {CURRENT_PROFILES}, changes AS (
    SELECT kind, id, arg_max(review_count, line_no) AS review_count,
           arg_max(stars, line_no) AS stars
    FROM (
        SELECT 'user' AS kind, user_id AS id, line_no, review_count, average_stars AS stars
        FROM ({PARSED_USER_LINES}) WHERE status = 'ok'
        UNION ALL
        SELECT 'business', business_id, line_no, review_count, stars
        FROM ({PARSED_BUSINESS_LINES}) WHERE status = 'ok'
    ) GROUP BY ALL
)
SELECT kind, id, coalesce(c.review_count, p.review_count) AS review_count,
       coalesce(c.stars, p.stars) AS stars,
       CASE WHEN p.stars IS NULL THEN 'inserted'
            WHEN c.stars <> p.stars OR c.review_count <> p.review_count THEN 'updated'
            ELSE 'unchanged' END AS action
FROM profiles p FULL JOIN changes c USING (kind, id)"""
