-- uses: profiled_views
SELECT title, count(*) AS total_uv,
    count(*) FILTER (NOT has_profile) AS no_profile,
    count(*) FILTER (has_profile AND cells = 0) AS no_cell,
    count(*) FILTER (cells = 1) AS one_cell,
    count(*) FILTER (cells > 1) AS several_cells
FROM (
    SELECT title, user_no, has_profile, count(DISTINCT cell) AS cells
    FROM profiled_views
    GROUP BY ALL
)
GROUP BY title
