-- uses: catalog_push_check, ranking_push_check
SELECT push_id, 'lineup' AS feed, 'lineup-v3' AS schema_version, verdict FROM catalog_push_check
UNION ALL
SELECT push_id, 'ranking', 'ranking-v2', verdict FROM ranking_push_check
