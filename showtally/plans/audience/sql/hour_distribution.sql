-- uses: title_views, title_unique_viewers
WITH hours AS (
    SELECT title, local_hour, count(DISTINCT user_no) AS uv,
        sum(uv) OVER (PARTITION BY title)::BIGINT AS total,
        (2000 * uv + total) // (2 * total) / 10 AS share
    FROM (SELECT title, unnest(range(24)) AS local_hour FROM title_unique_viewers)
    LEFT JOIN title_views USING (title, local_hour)
    GROUP BY title, local_hour
)
SELECT title, total AS hour_uv_sum, string_agg(share, '|' ORDER BY local_hour) AS hour_dist
FROM hours
GROUP BY ALL
