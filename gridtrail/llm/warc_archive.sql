WITH payloads AS (
    SELECT page_id, url, coalesce(html, '') AS payload FROM pages
), grouped AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000 THEN max(page_id) OVER (PARTITION BY payload) ELSE page_id END AS stored
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN stored = page_id THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(stored, page_id) AS refers_to
FROM grouped
