-- uses: profiled_views
SELECT title, gender, age_group, count(DISTINCT user_no) AS uv
FROM profiled_views
GROUP BY ALL
