-- The exact figures that the estimated catalog reach is held against.
-- uses: title_views, padding
SELECT site_id, count(DISTINCT title) AS matched_titles, count(DISTINCT user_no) AS uv
FROM (
    SELECT site_id, trim(title, (FROM padding)) AS trimmed
    FROM catalog_target
    WHERE status = 'onair'
)
LEFT JOIN (
    SELECT DISTINCT title, user_no, trim(title, (FROM padding)) AS trimmed FROM title_views
) USING (trimmed)
GROUP BY site_id
