-- uses: profiled_views, title_unique_viewers
WITH shares AS (
    SELECT title, total_uv, cell,
        (2000 * count(DISTINCT user_no) + total_uv) // (2 * total_uv) / 10 AS share
    FROM profiled_views
    JOIN title_unique_viewers USING (title)
    WHERE total_uv >= 30 AND decade IS NOT NULL AND gender <> '알 수 없음'
    GROUP BY title, total_uv, cell
)
SELECT title, total_uv, coalesce(COLUMNS('^[fm][1-6]0$'), 0)
FROM shares
PIVOT (max(share) FOR cell IN (f10, f20, f30, f40, f50, f60, m10, m20, m30, m40, m50, m60))
