-- uses: all_views
SELECT as_of, title,
    count(DISTINCT user_no) FILTER (local_date BETWEEN as_of - 28 AND as_of) AS total_uv,
    total_uv - count(DISTINCT user_no) FILTER (local_date BETWEEN as_of - 29 AND as_of - 1)
        AS uv_change
FROM (SELECT *, DATE '2026-03-09' + unnest(range(7))::INT AS as_of FROM all_views)
GROUP BY as_of, title
HAVING total_uv > 0
