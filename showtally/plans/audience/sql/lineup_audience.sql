-- uses: title_views, accepted_entries, padding
WITH audiences AS (
    SELECT trim(title, (FROM padding)) AS trimmed, count(DISTINCT user_no) AS uv
    FROM title_views
    GROUP BY 1
)
SELECT site_id, slug, title, status, coalesce(uv, 0) AS total_uv,
    rank() OVER (PARTITION BY site_id ORDER BY total_uv DESC) AS site_rank
FROM (SELECT *, trim(title, (FROM padding)) AS trimmed FROM accepted_entries)
LEFT JOIN audiences USING (trimmed)
WHERE next_push_id IS NULL
