-- Every ordered pair of titles of 30 or more viewers that share any, with its exact overlap.
-- uses: title_views, title_unique_viewers
WITH viewers AS (
    SELECT DISTINCT title, total_uv, user_no
    FROM title_views
    JOIN title_unique_viewers USING (title)
    WHERE total_uv >= 30
)
SELECT one.title, other.title AS other_title, count(*) AS shared_uv,
    shared_uv / (one.total_uv + other.total_uv - shared_uv) AS jaccard
FROM viewers AS one
JOIN viewers AS other ON one.user_no = other.user_no AND one.title <> other.title
GROUP BY one.title, one.total_uv, other.title, other.total_uv
