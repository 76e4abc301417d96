-- uses: profiled_views, segment_viewers, title_unique_viewers
WITH base AS (
    SELECT gender, age_group,
        count(DISTINCT user_no) / (SELECT count(DISTINCT user_no) FROM profiled_views) AS share
    FROM profiled_views
    WHERE cell IS NOT NULL
    GROUP BY gender, age_group
)
SELECT title, gender, age_group, uv, 100 * (uv / total_uv) / share AS affinity
FROM segment_viewers
JOIN base USING (gender, age_group)
JOIN title_unique_viewers USING (title)
WHERE total_uv >= 30
