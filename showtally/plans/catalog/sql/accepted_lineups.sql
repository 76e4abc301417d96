-- Each site's accepted pushes, numbered, with their neighbours.
-- uses: catalog_push_check
SELECT site_id, push_id, pushed_at,
    row_number() OVER site AS push_no,
    lag(push_id) OVER site AS previous_push_id,
    lead(push_id) OVER site AS next_push_id,
    lead(pushed_at) OVER site AS next_pushed_at
FROM feed_pushes
JOIN catalog_push_check USING (push_id, site_id)
WHERE verdict = 'accepted'
WINDOW site AS (PARTITION BY site_id ORDER BY pushed_at, push_id)
