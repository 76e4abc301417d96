-- uses: all_views
SELECT title, local_date,
    count(*) FILTER (epoch_us(known_at) <= epoch_us(local_date + INTERVAL 20 HOUR)) AS first_uv,
    count(*) AS final_uv,
    max(known_at) AS settled_at
FROM (
    SELECT title, local_date, user_no, min(first_loaded_at) AS known_at
    FROM all_views
    WHERE local_date BETWEEN DATE '2026-02-15' AND DATE '2026-03-15'
    GROUP BY ALL
)
GROUP BY title, local_date
HAVING final_uv > first_uv
