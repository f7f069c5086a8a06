"""DuckDB SQL for the similarity queries, computed by brute force over all co-rated pairs."""

from starweave.queries.common_sql import HAS_IDS

RATERS = f"raters AS (SELECT DISTINCT user_id, business_id FROM train_ratings WHERE {HAS_IDS})"

OVERLAPS = """sizes AS (SELECT business_id, count(*) AS n FROM raters GROUP BY ALL),
shared AS (
    SELECT business_id1, business_id2, x.n AS n_raters1, y.n AS n_raters2, n_common,
           n_common / (x.n + y.n - n_common) AS similarity
    FROM (
        SELECT a.business_id AS business_id1, b.business_id AS business_id2, count(*) AS n_common
        FROM raters a JOIN raters b ON a.user_id = b.user_id AND a.business_id < b.business_id
        GROUP BY ALL
    )
    JOIN sizes x ON x.business_id = business_id1
    JOIN sizes y ON y.business_id = business_id2
)"""

MINHASHES = """hashes AS (
    SELECT user_id, i,
           ((611953 * i * i * i % 999983) * x + 350377 * i * i % 999983) % 9999991 % m AS h
    FROM (
        SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS x, count(*) OVER () AS m,
               unnest(range(1, 21)) AS i
        FROM (SELECT DISTINCT user_id FROM raters)
    )
), minima AS (
    SELECT business_id, i, min(h) AS h, count(*) AS n_raters
    FROM raters JOIN hashes USING (user_id) GROUP BY ALL
)"""

_BANDS = """bands AS (
    SELECT business_id, (i - 1) // 2 AS band, min(h) AS band_low, max(h) AS band_high
    FROM minima GROUP BY ALL
)"""

_CANDIDATES = """candidates AS (
    SELECT a.business_id AS business_id1, b.business_id AS business_id2,
           count(DISTINCT (band_low, band_high)) AS n_buckets,
           bool_or(a.band = b.band) AS same_position
    FROM bands a JOIN bands b USING (band_low, band_high)
    WHERE a.business_id < b.business_id
    GROUP BY ALL
)"""

SIGNATURES = f"""
WITH {RATERS}, {MINHASHES}
SELECT business_id, n_raters, list(h ORDER BY i) AS signature FROM minima GROUP BY ALL"""

BAND_BUCKETS = f"""
WITH {RATERS}, {MINHASHES}, {_BANDS}
SELECT *, count(*) OVER (PARTITION BY band_low, band_high) AS bucket_size
FROM (SELECT DISTINCT band_low, band_high, business_id FROM bands)"""

CANDIDATE_PAIRS = (
    f"WITH {RATERS}, {MINHASHES}, {_BANDS}, {_CANDIDATES} SELECT * FROM candidates"
)

SIMILAR_BUSINESSES = (
    f"WITH {RATERS}, {OVERLAPS} SELECT * FROM shared WHERE similarity >= 0.5"
)

NEAREST_BUSINESSES = f"""
WITH {RATERS}, {OVERLAPS}
SELECT business_id,
       row_number() OVER (
           PARTITION BY business_id ORDER BY similarity DESC, n_common DESC, similar_id
       )::INT AS rank,
       similar_id, n_common, similarity
FROM (
    SELECT business_id1 AS business_id, business_id2 AS similar_id, n_common, similarity FROM shared
    UNION ALL SELECT business_id2, business_id1, n_common, similarity FROM shared
)
QUALIFY rank <= 10"""

SIMILAR_USERS = f"""
WITH {RATERS}, active AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM raters QUALIFY n >= 10
)
SELECT a.user_id AS user_id1, b.user_id AS user_id2, count(*) AS n_common,
       count(*) / (a.n + b.n - count(*)) AS similarity
FROM active a JOIN active b ON a.business_id = b.business_id AND a.user_id < b.user_id
WHERE 5 * least(a.n, b.n) >= 4 * greatest(a.n, b.n)
GROUP BY a.user_id, b.user_id, a.n, b.n
HAVING 5 * count(*) >= 4 * (a.n + b.n - count(*))"""

BUSINESS_GROUPS = f"""
WITH RECURSIVE {RATERS}, {OVERLAPS}, links AS MATERIALIZED (
    SELECT business_id1 AS business_id, business_id2 AS partner FROM shared WHERE similarity >= 0.5
    UNION ALL SELECT business_id2, business_id1 FROM shared WHERE similarity >= 0.5
), reached(business_id, origin) AS (
    SELECT business_id, business_id FROM links
    UNION SELECT partner, origin FROM reached JOIN links USING (business_id) WHERE origin < partner
)
SELECT business_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, n_links
FROM (SELECT business_id, min(origin) AS group_id FROM reached GROUP BY ALL)
JOIN (SELECT business_id, count(*) AS n_links FROM links GROUP BY ALL) USING (business_id)"""

RECALL_BY_SIMILARITY = f"""
WITH {RATERS}, {OVERLAPS}, {MINHASHES}, {_BANDS}, {_CANDIDATES}
SELECT (10 * n_common // (n_raters1 + n_raters2 - n_common))::INT AS tenth,
       count(*) AS n_pairs, count(n_buckets) AS n_found, count(n_buckets) / count(*) AS recall
FROM shared LEFT JOIN candidates USING (business_id1, business_id2)
GROUP BY tenth"""

BAND_LAYOUTS = f"""
WITH {RATERS}, {OVERLAPS}, {MINHASHES}, layouts AS (
    SELECT n_bands, ceil(20 / n_bands)::INT AS band_length
    FROM (VALUES (4), (5), (7), (10)) t(n_bands)
), entries AS (
    SELECT DISTINCT n_bands, business_id, list(h ORDER BY h) AS bucket
    FROM minima, layouts GROUP BY n_bands, business_id, (i - 1) // band_length
), candidates AS (
    SELECT DISTINCT n_bands, a.business_id AS business_id1, b.business_id AS business_id2
    FROM entries a JOIN entries b USING (n_bands, bucket) WHERE a.business_id < b.business_id
), largest AS (
    SELECT n_bands, max(n) AS n
    FROM (SELECT n_bands, count(*) AS n FROM entries GROUP BY n_bands, bucket) GROUP BY ALL
)
SELECT n_bands, band_length, coalesce(largest.n, 0) AS largest_bucket,
       count(business_id1) AS n_candidates, count(*) FILTER (similarity >= 0.5) AS n_similar
FROM layouts
LEFT JOIN largest USING (n_bands)
LEFT JOIN candidates USING (n_bands)
LEFT JOIN shared USING (business_id1, business_id2)
GROUP BY ALL"""

SIMILAR_BEFORE_AND_AFTER = f"""
WITH raters AS (
    SELECT user_id, business_id FROM train_ratings WHERE {HAS_IDS}
    UNION SELECT user_id, business_id FROM rating_feed WHERE {HAS_IDS}
), {OVERLAPS}
SELECT business_id1, business_id2, o.similarity AS old_similarity, n.similarity AS new_similarity,
       CASE WHEN o.similarity IS NULL THEN 'added'
            WHEN n.similarity IS NULL THEN 'removed'
            ELSE 'kept' END AS change
FROM ({SIMILAR_BUSINESSES}) o
FULL JOIN (SELECT * FROM shared WHERE similarity >= 0.5) n USING (business_id1, business_id2)"""
