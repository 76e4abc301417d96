-- The characters that trimming strips: U+0009 to U+000D, U+FEFF and the Unicode separators.
SELECT string_agg(chr(point::INT), '') || chr(65279) AS characters
FROM range(9, 12289) AS points(point)
WHERE point <= 13 OR regexp_matches(chr(point::INT), '\p{Z}')
