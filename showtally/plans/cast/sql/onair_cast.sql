-- uses: title_cast, demographic_shares, newest_pushes, padding
SELECT person_name, row_number() OVER (ORDER BY person_name) AS position
FROM title_cast
SEMI JOIN demographic_shares USING (title)
WHERE trim(title, (FROM padding)) IN (
    SELECT trim(coalesce(title, ''), (FROM padding))
    FROM lineup_rows
    JOIN newest_pushes USING (push_id)
    WHERE lower(status) = 'onair'
)
GROUP BY person_name
