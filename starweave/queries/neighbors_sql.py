"""DuckDB reference SQL for the neighbor queries, using brute force over all co-rated pairs."""

from itertools import product

from starweave.queries.common_sql import (
    DISTINCT_EVENTS,
    HAS_IDS,
    IS_VALID,
    KNOWN_PROFILES,
    LATEST_RATINGS,
    VALID_RATINGS,
)

_RATINGS_WITH_FEED = f"""{DISTINCT_EVENTS}, ratings AS (
    SELECT row_number() OVER (ORDER BY part, rated_at NULLS FIRST, position) AS line_no,
           user_id, business_id, stars
    FROM (
        SELECT 0 AS part, NULL AS rated_at, line_no AS position, user_id, business_id, stars
        FROM train_ratings WHERE {IS_VALID}
        UNION ALL SELECT 1, rated_at, event_id, user_id, business_id, stars FROM feed
    )
)"""

_REQUESTED_PAIRS = (
    f"SELECT DISTINCT user_id, business_id FROM test_pairs WHERE {HAS_IDS}"
)
_HELD_OUT = f"SELECT * FROM val_ratings WHERE {IS_VALID}"

_CO_RATING_SUMS_CTE = f"""{LATEST_RATINGS}, sums AS (
    SELECT a.business_id AS business_id1, b.business_id AS business_id2, count(*) AS n_common,
           sum(a.stars) AS sum1, sum(b.stars) AS sum2,
           sum(a.stars * a.stars) AS sum_sq1, sum(b.stars * b.stars) AS sum_sq2,
           sum(a.stars * b.stars) AS sum_product
    FROM latest a JOIN latest b USING (user_id) GROUP BY ALL
)"""


def _weights_cte(min_common: int) -> str:
    """Build the CTEs for similarity weights in both directions, including self-pairs."""
    return f"""{_CO_RATING_SUMS_CTE}, weights AS (
    SELECT business_id1, business_id2, n_common, covariance / sqrt(variance1 * variance2) AS weight
    FROM (
        SELECT *, n_common * sum_product - sum1 * sum2 AS covariance,
               n_common * sum_sq1 - sum1 * sum1 AS variance1,
               n_common * sum_sq2 - sum2 * sum2 AS variance2
        FROM sums
    )
    WHERE n_common >= {min_common} AND variance1 > 0 AND variance2 > 0 AND covariance > 0
)"""


def _neighbors_cte(requests_sql: str, min_common: int, k: int) -> str:
    return f"""{_weights_cte(min_common)}, requests AS ({requests_sql}), neighbors AS (
    SELECT p.user_id, p.business_id,
           row_number() OVER (
               PARTITION BY p.user_id, p.business_id ORDER BY weight DESC, r.line_no
           )::INT AS rank,
           r.business_id AS neighbor_id, r.stars, weight
    FROM (SELECT DISTINCT user_id, business_id FROM requests) p
    JOIN ratings r ON r.user_id = p.user_id
    JOIN weights ON business_id1 = p.business_id AND business_id2 = r.business_id
    QUALIFY rank <= {k}
)"""


def build_predictions_sql(
    requests_sql: str, min_common: int = 300, k: int = 50, default: float = 0.0
) -> str:
    """Build SQL that scores the rows of ``requests_sql`` using a table named ``ratings``."""
    return f"""
WITH {_neighbors_cte(requests_sql, min_common, k)}
SELECT requests.*, coalesce(n_ratings, 0) AS n_ratings,
       user_mean IS NULL OR business_mean IS NULL AS is_cold,
       coalesce(estimate, business_mean, user_mean, {default}) AS prediction,
       CASE WHEN estimate IS NOT NULL THEN 'neighbors'
            WHEN business_mean IS NOT NULL THEN 'business_mean'
            WHEN user_mean IS NOT NULL THEN 'user_mean'
            ELSE 'default' END AS source
FROM requests
LEFT JOIN (
    SELECT user_id, business_id, nullif(sum(stars * weight), 0) / sum(weight) AS estimate
    FROM neighbors GROUP BY ALL
) USING (user_id, business_id)
LEFT JOIN (
    SELECT user_id, count(*) AS n_ratings, avg(stars) AS user_mean FROM ratings GROUP BY ALL
) USING (user_id)
LEFT JOIN (
    SELECT business_id, avg(stars) AS business_mean FROM ratings GROUP BY ALL
) USING (business_id)
WHERE {HAS_IDS}"""


_RMSE = "sqrt(avg((prediction - stars) ** 2)) AS rmse"
ERRORS = f"{_RMSE}, avg(abs(prediction - stars)) AS mae"
_COVERAGE = (
    "count(*) AS n_rows, count(*) FILTER (source = 'neighbors') AS n_by_neighbors"
)
_ALPHA = "n_ratings / greatest(max(n_ratings) OVER (), 1) AS alpha"

NEIGHBOR_PREDICTIONS = f"""
WITH {VALID_RATINGS}
SELECT line_no, user_id, business_id, prediction, source FROM ({build_predictions_sql("FROM test_pairs")})"""

REQUIRED_PAIRS = f"""
WITH {VALID_RATINGS}
SELECT r.business_id AS neighbor_id, t.business_id AS target_id, count(DISTINCT user_id) AS n_users
FROM test_pairs t JOIN ratings r USING (user_id)
WHERE t.business_id IN (SELECT business_id FROM ratings)
GROUP BY ALL"""

REQUESTED_WEIGHTS = f"""
WITH {VALID_RATINGS}, {_weights_cte(300)}
SELECT DISTINCT r.business_id AS neighbor_id, t.business_id AS target_id, n_common, weight
FROM test_pairs t JOIN ratings r USING (user_id)
JOIN weights ON business_id1 = r.business_id AND business_id2 = t.business_id"""

CO_RATING_SUMS = f"""
WITH {VALID_RATINGS}, {_CO_RATING_SUMS_CTE}
SELECT * FROM sums WHERE business_id1 < business_id2 AND n_common >= 2"""

PEARSON_WEIGHTS = f"""
WITH {VALID_RATINGS}, {_weights_cte(300)} SELECT * FROM weights WHERE business_id1 < business_id2"""

TOP_NEIGHBORS = f"""
WITH {VALID_RATINGS}, {_neighbors_cte("FROM test_pairs", 300, 50)}
SELECT * FROM requests JOIN neighbors USING (user_id, business_id)"""

COLD_START_PREDICTIONS = f"""
WITH {VALID_RATINGS}
SELECT line_no, user_id, business_id, prediction, source
FROM ({build_predictions_sql("FROM test_pairs", default=2.5)}) WHERE is_cold"""

BLEND_CONFIDENCE = f"""
WITH {VALID_RATINGS}
SELECT *, {_ALPHA}
FROM (
    SELECT *, (SELECT count(*) FROM ratings r WHERE r.user_id = p.user_id) AS n_ratings
    FROM ({_REQUESTED_PAIRS}) p
)"""

PROFILE_BLEND = f"""
WITH {VALID_RATINGS}, {KNOWN_PROFILES}
SELECT *, alpha * cf_prediction + (1 - alpha) * profile_score AS prediction
FROM (
    SELECT user_id, business_id, prediction AS cf_prediction,
           (coalesce(u.stars, 2.5) + coalesce(b.stars, 2.5)) / 2 AS profile_score, {_ALPHA}
    FROM ({build_predictions_sql(_REQUESTED_PAIRS, 200, default=2.5)})
    LEFT JOIN known_profiles u ON u.kind = 'user' AND u.id = user_id
    LEFT JOIN known_profiles b ON b.kind = 'business' AND b.id = business_id
)"""

TOP_RECOMMENDATIONS = f"""
WITH {VALID_RATINGS}, {_weights_cte(300)}, listed AS (
    SELECT * FROM weights WHERE business_id1 <> business_id2
    QUALIFY row_number() OVER (PARTITION BY business_id1 ORDER BY weight DESC, business_id2) <= 50
), candidates AS (
    SELECT user_id, business_id2 AS business_id,
           sum(weight * stars) / sum(weight) AS score, sum(weight) AS support
    FROM latest JOIN listed ON business_id1 = latest.business_id
    GROUP BY user_id, business_id2
)
SELECT user_id,
       row_number() OVER (
           PARTITION BY user_id ORDER BY round(score, 6) DESC, round(support, 6) DESC, business_id
       )::INT AS rank,
       business_id, score, support
FROM candidates ANTI JOIN latest USING (user_id, business_id)
QUALIFY rank <= 10"""

EXPOSURE = f"""
WITH {VALID_RATINGS}
SELECT business_id, n_ratings, count(rank) AS n_listed, count(*) FILTER (rank = 1) AS n_first
FROM (SELECT business_id, count(*) AS n_ratings FROM ratings GROUP BY ALL)
LEFT JOIN ({TOP_RECOMMENDATIONS}) USING (business_id)
GROUP BY ALL"""

_BIAS_ITERATIONS = ", ".join(f"""businesses_{iteration} AS (
    SELECT business_id, sum(centered - bias) / (count(*) + 5) AS bias
    FROM centered_ratings JOIN users_{iteration - 1} USING (user_id) GROUP BY business_id
), users_{iteration} AS (
    SELECT user_id, sum(centered - bias) / (count(*) + 5) AS bias
    FROM centered_ratings JOIN businesses_{iteration} USING (business_id) GROUP BY user_id
)""" for iteration in range(1, 11))

BASELINE_PREDICTIONS = f"""
WITH {VALID_RATINGS},
centered_ratings AS (SELECT *, stars - avg(stars) OVER () AS centered FROM ratings),
users_0 AS (SELECT DISTINCT user_id, 0.0 AS bias FROM ratings), {_BIAS_ITERATIONS}
SELECT line_no, user_id, business_id,
       (SELECT coalesce(avg(stars), 2.5) FROM ratings)
           + coalesce(u.bias, 0) + coalesce(b.bias, 0) AS prediction
FROM test_pairs
LEFT JOIN users_10 u USING (user_id)
LEFT JOIN businesses_10 b USING (business_id)
WHERE {HAS_IDS}"""

ERRORS_BY_SOURCE = f"""
WITH {VALID_RATINGS}, scored AS ({build_predictions_sql(_HELD_OUT)})
SELECT source, count(*) AS n_rows, {ERRORS} FROM scored GROUP BY source
UNION ALL SELECT 'all', count(*), {ERRORS} FROM scored"""

ERRORS_BY_STARS = f"""
WITH {VALID_RATINGS}
SELECT floor(stars)::BIGINT AS whole_stars, count(*) AS n_rows,
       count(*) FILTER (abs(prediction - stars) < 1 - 1e-9) AS n_close,
       avg(prediction - stars) AS bias, {_RMSE}
FROM ({build_predictions_sql(_HELD_OUT)}) GROUP BY whole_stars"""

ERRORS_BY_SETTING = f"WITH {VALID_RATINGS} " + " UNION ALL ".join(
    f"""
SELECT {min_common} AS min_common, {k} AS k, {_COVERAGE}, {_RMSE}
FROM ({build_predictions_sql(_HELD_OUT, min_common, k, 2.5)})"""
    for min_common, k in product((50, 100, 200, 300), (10, 25, 50))
)

ERRORS_BY_FOLD = f"""
WITH folded AS (
    WITH {VALID_RATINGS}, {LATEST_RATINGS}
    SELECT *, ((line_no % 5 + 5) % 5)::INT AS fold FROM latest
)""" + " UNION ALL ".join(
    f"""(
WITH ratings AS (FROM folded WHERE fold <> {fold})
SELECT fold, {_COVERAGE}, {ERRORS}
FROM ({build_predictions_sql(f"FROM folded WHERE fold = {fold}", 200, default=2.5)}) GROUP BY fold)"""
    for fold in range(5)
)

HIT_RATES = f"""
WITH {VALID_RATINGS}, liked AS (
    SELECT user_id, business_id FROM ({_HELD_OUT}) WHERE stars >= 4
    EXCEPT SELECT user_id, business_id FROM ratings
), per_user AS (
    SELECT user_id, k, count(*) AS n_liked, count(*) FILTER (rank <= k) AS hits
    FROM (SELECT *, unnest([1, 5, 10]) AS k FROM liked)
    LEFT JOIN ({TOP_RECOMMENDATIONS}) USING (user_id, business_id)
    GROUP BY ALL
)
SELECT k, count(user_id) AS n_users, coalesce(sum(hits), 0)::BIGINT AS n_hits,
       avg((hits > 0)::INT) AS hit_rate, avg(hits / n_liked) AS mean_recall
FROM (VALUES (1), (5), (10)) t(k) LEFT JOIN per_user USING (k)
GROUP BY k"""

WEIGHTS_BEFORE_AND_AFTER = f"""
WITH earlier AS ({PEARSON_WEIGHTS}), later AS (
    WITH {_RATINGS_WITH_FEED}, {_weights_cte(300)}
    SELECT business_id1, business_id2, sums.n_common, weight
    FROM sums LEFT JOIN weights USING (business_id1, business_id2)
    WHERE business_id1 < business_id2
)
SELECT business_id1, business_id2, later.n_common,
       earlier.weight AS old_weight, later.weight AS new_weight
FROM later LEFT JOIN earlier USING (business_id1, business_id2)
WHERE coalesce(earlier.weight, later.weight) IS NOT NULL"""

PREDICTIONS_BEFORE_AND_AFTER = f"""
SELECT user_id, business_id, o.prediction AS old_prediction, o.source AS old_source,
       n.prediction AS new_prediction, n.source AS new_source
FROM (WITH {VALID_RATINGS} FROM ({build_predictions_sql(_REQUESTED_PAIRS)})) o
JOIN (WITH {_RATINGS_WITH_FEED} FROM ({build_predictions_sql(_REQUESTED_PAIRS)})) n
USING (user_id, business_id)"""
