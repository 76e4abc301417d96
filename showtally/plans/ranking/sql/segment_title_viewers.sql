-- The exact viewers of every title in each of the 21 segments.
-- uses: profiled_views, ranking_segments
SELECT segment.gender, segment.age, title, count(DISTINCT user_no) AS uv
FROM (SELECT DISTINCT title, user_no, gender, decade FROM profiled_views) AS viewer
JOIN ranking_segments AS segment
    ON segment.gender IN ('MF', viewer.gender) AND segment.age IN ('', decade::VARCHAR)
GROUP BY ALL
