-- uses: audience_report, padding
WITH entries AS (
    SELECT title, line_no, unnest(pieces) AS entry, generate_subscripts(pieces, 1) AS place
    FROM (SELECT *, string_split(cast_info, ',') AS pieces FROM edited_report)
), roles AS (
    SELECT title, name, arg_max(role, (line_no, place)) AS role
    FROM (
        SELECT *, trim(split_part(entry, ':', 1), characters) AS name,
            trim(substr(entry, instr(entry, ':') + 1), characters) AS role
        FROM entries, padding
        WHERE contains(entry, ':')
    )
    WHERE name <> '' AND role <> ''
    GROUP BY ALL
), edits AS (
    SELECT title, bool_or(trim(branded, characters) = '1') AS flagged FROM edited_report, padding
    GROUP BY title
)
SELECT report.* REPLACE (
    coalesce(flagged, false)::INT AS branded,
    array_to_string([
        concat_ws(':', piece, by_name[trim(piece, characters)])
        FOR piece IN string_split(cast_info, ',')
    ], ',') AS cast_info
)
FROM padding, audience_report AS report
LEFT JOIN edits USING (title)
LEFT JOIN (SELECT title, map(list(name), list(role)) AS by_name FROM roles GROUP BY title)
    USING (title)
