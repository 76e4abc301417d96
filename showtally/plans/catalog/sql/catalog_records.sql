-- uses: catalog_keys, push_settings, padding
WITH typed AS (
    SELECT push_id, line_no, coalesce(COLUMNS(* EXCLUDE (push_id, line_no)), '') FROM lineup_rows
), trimmed AS (
    SELECT push_id, line_no, trim(COLUMNS(* EXCLUDE (push_id, line_no)), characters)
    FROM (SELECT *, (FROM padding) AS characters FROM typed)
), flags AS (
    SELECT push_id, line_no, lower(COLUMNS('^is_')) IN ('1', 'true', 'y', 'yes') FROM trimmed
), cell AS (
    SELECT *,
        CASE WHEN regexp_full_match(premiere, '\d{4}-\d\d-\d\d') AND premiere >= '0001'
            THEN try_cast(premiere AS DATE) END AS premiere_date
    FROM trimmed
)
SELECT push_id, line_no, slug, typed.title,
    if(typed.status = '', 'onair', lower(cell.status)) AS status,
    typed.genre, typed.sub_genres, typed.rating, typed.cast_names,
    premiere_date AS premiere,
    coalesce(month(premiere_date) || '월', regexp_extract(cell.premiere, '^\d\d?월$'))
        AS premiere_month,
    typed.air_days,
    try_cast(regexp_extract(cell.episodes, '^\d+$') AS INT) AS episodes,
    flags.is_original, flags.is_primary_only, flags.is_special,
    nullif(cell.special_url, '') AS special_url,
    CASE WHEN regexp_matches(lower(cell.poster_url), '^https?://img\.(primary|partner)\.example/')
        THEN cell.poster_url END AS poster,
    sort_order,
    coalesce(updated_at, '') AS updated_at,
    CASE cell.platform WHEN 't' THEN 'Primary' WHEN 'tw' THEN 'Primary·Partner'
        WHEN 'w' THEN 'Partner' ELSE cell.platform END AS platform,
    typed.synopsis, cell.preview_url,
    nullif(cell.primary_url, '') AS primary_url,
    nullif(cell.partner_url, '') AS partner_url,
    flags.is_partner_original, flags.is_partner_only
FROM catalog_keys
JOIN typed USING (push_id, line_no)
JOIN cell USING (push_id, line_no)
JOIN flags USING (push_id, line_no)
LEFT JOIN push_settings USING (push_id)
