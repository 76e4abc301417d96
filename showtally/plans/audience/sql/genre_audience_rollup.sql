-- uses: profiled_views, title_metadata
SELECT grouping(genre, gender, age_group)::INT AS level, genre, gender, age_group,
    count(DISTINCT user_no) AS uv
FROM profiled_views
JOIN (SELECT title, coalesce(genre, '') AS genre FROM title_metadata) USING (title)
GROUP BY CUBE (genre, gender, age_group)
HAVING uv > 0
