-- uses: accepted_entries
SELECT site_id, slug, arg_min(push_id, push_no) AS first_push_id, status,
    arg_max(title, push_no) AS title,
    min(pushed_at) AS valid_from,
    arg_max_null(next_pushed_at, push_no) AS valid_to,
    count(*) AS push_count
FROM (
    SELECT *, push_no - rank() OVER (PARTITION BY site_id, slug, status ORDER BY push_no) AS period
    FROM accepted_entries
)
GROUP BY site_id, slug, status, period
