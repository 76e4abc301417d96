-- uses: dated_log
SELECT local_date, count(*) AS row_count, count(DISTINCT user_no) AS user_count,
    count(*) FILTER (log_type_cnt['01'] > 0) AS started_rows
FROM dated_log
GROUP BY local_date
