"""DuckDB SQL for the expected output of the streaming jobs after all input is processed."""

from starweave.queries.common_sql import DISTINCT_EVENTS, RATINGS_BY_ID, VALID_RATINGS
from starweave.queries.neighbors_sql import ERRORS, build_predictions_sql
from starweave.queries.similarity_sql import MINHASHES, RATERS

CURRENT_RATINGS = f"""
WITH {DISTINCT_EVENTS}
SELECT user_id, business_id, event_id, stars,
       count(*) OVER (PARTITION BY user_id, business_id) AS n_events
FROM feed
QUALIFY row_number() OVER (
    PARTITION BY user_id, business_id ORDER BY rated_at DESC NULLS LAST, event_id DESC
) = 1"""

DAILY_RATINGS = f"""
WITH {DISTINCT_EVENTS}
SELECT business_id, rated_at::DATE AS rated_day, count(*) FILTER (NOT late) AS n_ratings,
       avg(stars) FILTER (NOT late) AS mean_stars, count(*) FILTER (late) AS n_late
FROM (SELECT *, received_at > rated_at + INTERVAL 168 HOURS AS late FROM feed)
WHERE rated_at IS NOT NULL
GROUP BY ALL"""

UPDATED_MEANS = f"""
WITH {VALID_RATINGS}, {RATINGS_BY_ID}, {DISTINCT_EVENTS}
SELECT kind, id, count(*) FILTER (is_new) AS n_new, count(*) AS n_ratings, avg(stars) AS mean_stars
FROM (
    SELECT kind, id, stars, false AS is_new FROM by_id
    UNION ALL SELECT 'user', user_id, stars, true FROM feed
    UNION ALL SELECT 'business', business_id, stars, true FROM feed
)
GROUP BY ALL HAVING n_new > 0"""

UPDATED_SIGNATURES = f"""
WITH {RATERS}, {MINHASHES}, arrived AS (
    SELECT business_id, i, min(h) AS h
    FROM rating_feed JOIN hashes USING (user_id) WHERE business_id IS NOT NULL GROUP BY ALL
)
SELECT business_id, list(least(a.h, m.h) ORDER BY i) AS signature,
       (count(*) FILTER (m.h IS NULL OR a.h < m.h))::INT AS n_changed
FROM arrived a LEFT JOIN minima m USING (business_id, i)
GROUP BY business_id"""

DAILY_ERRORS = f"""
WITH {VALID_RATINGS}, {DISTINCT_EVENTS}
SELECT received_at::DATE AS received_day, count(*) AS n_events,
       count(*) FILTER (is_cold) AS n_cold, {ERRORS}
FROM ({build_predictions_sql("FROM feed")})
GROUP BY received_day"""
