-- uses: dated_log, coded_plays, works
SELECT media_type,
    CASE WHEN local_date IS NULL THEN 'bad_stamp'
        WHEN local_date NOT BETWEEN DATE '2026-02-15' AND DATE '2026-03-15' THEN 'outside_window'
        WHEN (media_type IN ('EPISODE', 'MOVIE', 'CHANNEL')) IS NOT TRUE THEN 'other_type'
        WHEN (log_type_cnt['01'] > 0) IS NOT TRUE THEN 'not_started'
        WHEN user_no IS NULL THEN 'no_user'
        WHEN row_id NOT IN (SELECT row_id FROM coded_plays JOIN works ON code = works.media_code)
            THEN 'no_title'
        WHEN media_code IN (
            SELECT media_code_from FROM code_redirect WHERE media_code_to IS NOT NULL
        ) THEN 'redirected'
        ELSE 'direct' END AS outcome,
    count(*) AS row_count
FROM dated_log
GROUP BY 1, 2
