SELECT site_id, slug, premiere_month,
    row_number() OVER (month ORDER BY premiere NULLS LAST, sort_order NULLS LAST, slug)::INT
        AS position,
    count(*) OVER month AS month_size,
    title, premiere
FROM (SELECT * REPLACE (coalesce(premiere_month, '') AS premiere_month) FROM catalog_target)
WHERE status = 'soon'
WINDOW month AS (PARTITION BY site_id, premiere_month)
