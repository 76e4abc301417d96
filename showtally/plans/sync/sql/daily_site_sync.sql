-- uses: push_verdicts, sync_dry_run
WITH pushes AS (
    SELECT site_id, feed, push_id, pushed_at, verdict,
        row_number() OVER newest_first AS recency,
        bool_and(verdict <> 'accepted') OVER newest_first AS failing
    FROM feed_pushes
    JOIN push_verdicts USING (push_id)
    WINDOW newest_first AS (PARTITION BY site_id, feed ORDER BY pushed_at DESC, push_id DESC)
)
SELECT site_id, feed, arg_min(push_id, recency) AS push_id, arg_min(verdict, recency) AS verdict,
    CASE would_publish WHEN true THEN 'published' WHEN false THEN 'unchanged' ELSE 'failed' END
        AS outcome,
    count(*) FILTER (failing) AS failed_pushes,
    min(pushed_at) FILTER (failing) AS failing_since
FROM pushes
LEFT JOIN sync_dry_run USING (site_id, feed)
GROUP BY site_id, feed, would_publish
