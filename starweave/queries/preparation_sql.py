"""DuckDB reference SQL for the preparation queries."""

from starweave.queries.common_sql import (
    CURRENT_PROFILES,
    DISTINCT_EVENTS,
    HAS_IDS,
    KNOWN_PROFILES,
    LATEST_RATINGS,
    RATINGS_BY_ID,
    VALID_RATINGS,
)

INPUT_QUALITY_ISSUES = f"""
WITH {CURRENT_PROFILES}, all_rows AS (
    SELECT 'train_ratings' AS table_name, * FROM train_ratings
    UNION ALL SELECT 'val_ratings', * FROM val_ratings
    UNION ALL SELECT 'test_pairs', *, 3.0 FROM test_pairs
), marked AS (
    SELECT *, {HAS_IDS} AS ok,
           user_id IN (SELECT id FROM profiles WHERE kind = 'user') AS has_user,
           business_id IN (SELECT id FROM profiles WHERE kind = 'business') AS has_business,
           EXISTS (SELECT 1 FROM train_ratings t
                   WHERE t.user_id = r.user_id AND t.business_id = r.business_id) AS trained
    FROM all_rows r
)
SELECT table_name,
       count(line_no) AS n_rows,
       count(*) FILTER (NOT ok) AS n_null_id,
       count(*) FILTER (ok AND (stars IS NULL OR NOT isfinite(stars))) AS n_bad_stars,
       count(*) FILTER (ok AND isfinite(stars) AND stars NOT BETWEEN 1 AND 5) AS n_off_scale,
       count(*) FILTER (ok) - count(DISTINCT (user_id, business_id)) FILTER (ok) AS n_repeats,
       count(*) FILTER (ok AND NOT has_user) AS n_no_user_profile,
       count(*) FILTER (ok AND NOT has_business) AS n_no_business_profile,
       count(*) FILTER (ok AND trained AND table_name <> 'train_ratings') AS n_leaked
FROM (VALUES ('train_ratings'), ('val_ratings'), ('test_pairs')) names(table_name)
LEFT JOIN marked USING (table_name)
GROUP BY table_name"""

PROFILE_ISSUES = f"""
WITH {VALID_RATINGS}, {RATINGS_BY_ID}, {CURRENT_PROFILES}
SELECT kind, id, if(review_count IS NULL, 'no_profile', 'stale') AS issue, n_rated, review_count
FROM (SELECT kind, id, count(DISTINCT partner) AS n_rated FROM by_id GROUP BY ALL)
LEFT JOIN profiles USING (kind, id)
WHERE review_count IS NULL OR review_count < n_rated"""

DEDUPED_RATINGS = f"""
WITH {VALID_RATINGS}
SELECT user_id, business_id, count(*) AS n_rows, arg_max(stars, line_no) AS latest_stars,
       avg(stars) AS mean_stars, max(stars) AS max_stars
FROM ratings GROUP BY ALL"""

ID_RANKS = f"""
SELECT kind, id, row_number() OVER (PARTITION BY kind ORDER BY id) - 1 AS idx
FROM (
    SELECT 'user' AS kind, user_id AS id FROM train_ratings WHERE {HAS_IDS}
    UNION SELECT 'business', business_id FROM train_ratings WHERE {HAS_IDS}
)"""

ENCODED_RATINGS = f"""
SELECT line_no,
       dense_rank() OVER (ORDER BY user_id) - 1 AS user_idx,
       dense_rank() OVER (ORDER BY business_id) - 1 AS business_idx,
       CASE WHEN isfinite(stars) THEN stars END AS stars
FROM train_ratings WHERE {HAS_IDS}"""

USER_MEANS = f"""
WITH {VALID_RATINGS}
SELECT user_id, count(*) AS n_ratings, count(DISTINCT business_id) AS n_businesses,
       avg(stars) AS mean_stars
FROM ratings GROUP BY ALL"""

BUSINESS_MEANS = f"""
WITH {VALID_RATINGS}
SELECT business_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_raters,
       avg(stars) AS mean_stars
FROM ratings GROUP BY ALL"""

USER_HISTORIES = f"""
WITH {VALID_RATINGS}
SELECT user_id, count(*) AS n_ratings, list(business_id ORDER BY line_no) AS business_ids,
       list(stars ORDER BY line_no) AS stars
FROM ratings GROUP BY user_id"""


def _rating_blocks(group_col: str, member_col: str, count_col: str) -> str:
    return f"""
WITH {VALID_RATINGS}, {LATEST_RATINGS}, numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY {group_col} ORDER BY {member_col}) - 1) // 1000 AS block_no,
           count(*) OVER (PARTITION BY {group_col}) AS {count_col}
    FROM latest
)
SELECT {group_col}, block_no, {count_col}, list({member_col} ORDER BY {member_col}) AS {member_col}s,
       list(stars ORDER BY {member_col}) AS stars
FROM numbered GROUP BY {group_col}, block_no, {count_col}"""


USER_BLOCKS = _rating_blocks("user_id", "business_id", "n_businesses")

BUSINESS_BLOCKS = _rating_blocks("business_id", "user_id", "n_raters")

TRAINING_PROFILES = (
    f"WITH {VALID_RATINGS}, {KNOWN_PROFILES} SELECT * FROM known_profiles"
)

REQUEST_ROUTES = f"""
WITH {VALID_RATINGS}
SELECT line_no, user_id, business_id,
       CASE WHEN NOT ({HAS_IDS}) THEN 'invalid'
            WHEN known_user AND known_business THEN 'warm'
            WHEN known_user THEN 'user_only'
            WHEN known_business THEN 'business_only'
            ELSE 'neither' END AS route,
       EXISTS (SELECT 1 FROM ratings r
               WHERE r.user_id = t.user_id AND r.business_id = t.business_id) AS already_rated
FROM (
    SELECT *, user_id IN (SELECT user_id FROM ratings) AS known_user,
           business_id IN (SELECT business_id FROM ratings) AS known_business
    FROM test_pairs
) t"""

TRAINING_FEATURES = f"""
WITH {VALID_RATINGS}, {CURRENT_PROFILES}
SELECT line_no, user_id, business_id,
       u.review_count AS user_review_count, u.stars AS user_stars,
       b.review_count AS business_review_count, b.stars AS business_stars, r.stars AS label
FROM ratings r
JOIN profiles u ON u.kind = 'user' AND u.id = user_id
JOIN profiles b ON b.kind = 'business' AND b.id = business_id"""

REQUEST_FEATURES = f"""
WITH {VALID_RATINGS}, {KNOWN_PROFILES}
SELECT line_no, user_id, business_id,
       coalesce(u.review_count, 0) AS user_review_count, coalesce(u.stars, 2.5) AS user_stars,
       coalesce(b.review_count, 0) AS business_review_count,
       coalesce(b.stars, 2.5) AS business_stars
FROM test_pairs
LEFT JOIN known_profiles u ON u.kind = 'user' AND u.id = user_id
LEFT JOIN known_profiles b ON b.kind = 'business' AND b.id = business_id
WHERE {HAS_IDS}"""


def _point_in_time_features_sql(entity_type: str) -> str:
    return f"""(
    SELECT event_id, count(h.stars) AS {entity_type}_review_count,
           coalesce(avg(h.stars), 2.5) AS {entity_type}_stars
    FROM feed e LEFT JOIN history h ON h.{entity_type}_id = e.{entity_type}_id AND h.received_at < e.received_at
    GROUP BY ALL
)"""


POINT_IN_TIME_FEATURES = f"""
WITH {VALID_RATINGS}, {DISTINCT_EVENTS}, history AS (
    SELECT user_id, business_id, stars, received_at FROM feed
    UNION ALL SELECT user_id, business_id, stars, '-infinity'::TIMESTAMP FROM ratings
)
SELECT event_id, user_id, business_id, user_review_count, user_stars,
       business_review_count, business_stars, stars AS label
FROM feed
JOIN {_point_in_time_features_sql("user")} USING (event_id)
JOIN {_point_in_time_features_sql("business")} USING (event_id)"""
