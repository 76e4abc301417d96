-- uses: title_views
SELECT title, count(DISTINCT user_no) AS total_uv,
    row_number() OVER (ORDER BY total_uv DESC, title) AS position
FROM title_views
GROUP BY title
