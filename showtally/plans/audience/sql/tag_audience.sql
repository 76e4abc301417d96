-- uses: profiled_views, title_tags
SELECT tag, count(DISTINCT title) AS title_count, count(DISTINCT user_no) AS total_uv,
    count(DISTINCT user_no) FILTER (gender = 'F') AS female_uv,
    count(DISTINCT user_no) FILTER (gender = 'M') AS male_uv
FROM profiled_views
JOIN title_tags USING (title)
GROUP BY tag
