"""Shared DuckDB SQL fragments for the reference queries, written for readability over speed."""

HAS_IDS = "user_id IS NOT NULL AND business_id IS NOT NULL"
IS_VALID = f"{HAS_IDS} AND isfinite(stars)"

VALID_RATINGS = f"ratings AS (SELECT * FROM train_ratings WHERE {IS_VALID})"

LATEST_RATINGS = """latest AS (
    SELECT user_id, business_id, max(line_no) AS line_no, arg_max(stars, line_no) AS stars
    FROM ratings GROUP BY ALL
)"""

DISTINCT_EVENTS = f"feed AS (SELECT DISTINCT * FROM rating_feed WHERE {IS_VALID})"

CURRENT_PROFILES = """profiles AS (
    SELECT kind, id, arg_max(review_count, line_no) AS review_count,
           arg_max(stars, line_no) AS stars
    FROM (
        SELECT 'user' AS kind, user_id AS id, line_no, review_count, average_stars AS stars
        FROM user_profiles
        UNION ALL
        SELECT 'business', business_id, line_no, review_count, stars FROM business_profiles
    )
    WHERE id IS NOT NULL AND review_count IS NOT NULL AND isfinite(stars)
    GROUP BY ALL
)"""

RATINGS_BY_ID = """by_id AS (
    SELECT 'user' AS kind, user_id AS id, business_id AS partner, stars FROM ratings
    UNION ALL
    SELECT 'business', business_id, user_id, stars FROM ratings
)"""

KNOWN_PROFILES = f"""{CURRENT_PROFILES}, {RATINGS_BY_ID},
known_profiles AS (SELECT * FROM profiles SEMI JOIN by_id USING (kind, id))"""
