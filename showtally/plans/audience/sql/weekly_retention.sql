-- uses: all_views
WITH weeks AS (
    SELECT title, user_no, date_trunc('week', local_date)::DATE AS week,
        min(week) OVER (PARTITION BY title, user_no) AS cohort_week
    FROM all_views
), cohorts AS (
    SELECT title, cohort_week, count(DISTINCT user_no) AS cohort_uv FROM weeks GROUP BY ALL
)
SELECT title, cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later,
    count(DISTINCT user_no) AS uv, cohort_uv, uv / cohort_uv AS retention
FROM weeks
JOIN cohorts USING (title, cohort_week)
GROUP BY title, cohort_week, week, cohort_uv
