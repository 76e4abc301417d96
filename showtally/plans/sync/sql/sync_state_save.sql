-- uses: pushed_hashes
SELECT *, TIMESTAMPTZ '2026-03-15 20:00:00+00' AS last_sync FROM pushed_hashes
UNION ALL BY NAME
FROM sync_state ANTI JOIN pushed_hashes USING (site_id, feed)
