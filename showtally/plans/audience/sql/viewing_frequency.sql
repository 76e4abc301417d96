-- uses: title_views
SELECT title, active_days, count(*) AS uv,
    sum(uv) OVER (PARTITION BY title ORDER BY active_days DESC)::BIGINT AS at_least_uv
FROM (
    SELECT title, user_no, count(DISTINCT local_date)::INT AS active_days
    FROM title_views
    GROUP BY ALL
)
GROUP BY title, active_days
