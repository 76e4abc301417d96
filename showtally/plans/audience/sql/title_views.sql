-- uses: all_views
SELECT title, user_no, local_date, local_hour
FROM all_views
WHERE local_date BETWEEN DATE '2026-02-15' AND DATE '2026-03-15'
