"""Reference DuckDB SQL for two of the corpus reports. Used as test oracles and not designed to scale."""

EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS normalised
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY normalised ORDER BY n_code_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY normalised) AS group_size,
       doc_id = keep_id AS kept,
       sha256(normalised) AS text_sha256
FROM texts
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), firsts AS (
    SELECT *, CASE WHEN payload_bytes >= 100 THEN min(page_id) OVER (PARTITION BY payload_digest) END AS first_id
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN first_id <> page_id THEN 'revisit' ELSE 'response' END AS record_type,
       nullif(first_id, page_id) AS refers_to
FROM firsts
"""
