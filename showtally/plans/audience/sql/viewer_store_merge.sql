-- uses: coded_plays, works
SELECT title, user_no, min(local_date) AS first_date, max(local_date) AS last_date,
    min(load_no) AS first_load, max(load_no) AS last_load
FROM (
    SELECT *,
        CASE WHEN epoch_us(loaded_at) < epoch_us(TIMESTAMP '2026-03-01') THEN 1
            WHEN epoch_us(loaded_at) < epoch_us(TIMESTAMP '2026-03-12') THEN 2
            ELSE 3 END AS load_no
    FROM coded_plays
    JOIN works ON code = media_code
)
GROUP BY ALL
