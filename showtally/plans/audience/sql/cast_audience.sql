-- uses: title_cast, title_views, title_unique_viewers
SELECT person_name, count(DISTINCT title) AS title_count, count(DISTINCT user_no) AS total_uv,
    arg_min(title, position) AS top_title
FROM title_cast
JOIN title_unique_viewers USING (title)
JOIN (SELECT DISTINCT title, user_no FROM title_views) USING (title)
GROUP BY person_name
