-- uses: title_views, title_unique_viewers
WITH days AS (
    SELECT title, DATE '2026-02-15' + unnest(range(29))::INT AS local_date
    FROM title_unique_viewers
    WHERE total_uv >= 30
), dated AS (
    SELECT *, min(local_date) OVER (PARTITION BY title, user_no) AS first_date FROM title_views
)
SELECT title, local_date, count(DISTINCT user_no) AS daily_uv,
    count(DISTINCT user_no) FILTER (first_date = local_date) AS new_uv,
    sum(new_uv) OVER (PARTITION BY title ORDER BY local_date)::BIGINT AS cumulative_uv
FROM days
LEFT JOIN dated USING (title, local_date)
GROUP BY title, local_date
