-- uses: title_views, title_unique_viewers
WITH weekdays AS (
    SELECT title, weekday, count(DISTINCT user_no) AS uv,
        sum(uv) OVER (PARTITION BY title)::BIGINT AS total,
        (2000 * uv + total) // (2 * total) / 10 AS share
    FROM (SELECT title, unnest(range(1, 8)) AS weekday FROM title_unique_viewers)
    LEFT JOIN (SELECT *, isodow(local_date) AS weekday FROM title_views) USING (title, weekday)
    GROUP BY title, weekday
)
SELECT title, total AS dow_uv_sum, string_agg(share, '|' ORDER BY weekday) AS dow_dist
FROM weekdays
GROUP BY ALL
