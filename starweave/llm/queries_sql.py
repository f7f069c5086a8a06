"""DuckDB equivalents of the queries that can be expressed in plain SQL."""

import string

EXACT_DUPLICATE_GROUPS = f"""
    WITH normalised AS (
        SELECT doc_id,
               translate(coalesce(text, ''), '{string.ascii_uppercase}',
                         '{string.ascii_lowercase}') AS text
        FROM documents
    )
    SELECT doc_id,
           max(doc_id) OVER equal AS keep_id,
           count(*) OVER equal AS group_size,
           doc_id = max(doc_id) OVER equal AS kept,
           sha256(text) AS text_sha256
    FROM normalised
    WINDOW equal AS (PARTITION BY text)
"""

CLOSEST_EMBEDDINGS = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
        FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ), scored AS (
        SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
        FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id
        WHERE q.vec_id % 50 = 0
    )
    SELECT query_id,
           row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
           vec_id,
           score
    FROM scored
    QUALIFY rank <= 5
"""

ARCHIVED_PAGES = """
    WITH payloads AS (
        SELECT page_id, coalesce(html, '') AS payload FROM pages
    ), linked AS (
        SELECT *,
               CASE WHEN strlen(payload) >= 100
                    THEN nullif(min(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
        FROM payloads
    )
    SELECT page_id,
           strlen(payload) AS payload_bytes,
           sha256(payload) AS payload_digest,
           if(refers_to IS NULL, 'response', 'revisit') AS record_type,
           refers_to
    FROM linked
"""
