-- The plays of all dates, each with every distinct code that it resolves to.
-- uses: dated_log
SELECT DISTINCT row_id, user_no, utc_hour, local_date, local_hour, loaded_at,
    coalesce(media_code_to, if(media_type = 'MOVIE', media_code, related_media_code)) AS code
FROM dated_log
LEFT JOIN code_redirect ON media_code = media_code_from
WHERE utc_hour IS NOT NULL
    AND user_no IS NOT NULL
    AND media_type IN ('EPISODE', 'MOVIE', 'CHANNEL')
    AND log_type_cnt['01'] > 0
