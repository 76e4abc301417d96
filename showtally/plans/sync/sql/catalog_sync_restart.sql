-- uses: sync_dry_run
WITH sites AS (
    SELECT site_id, count(item_id) AS held
    FROM (SELECT site_id FROM feed_pushes UNION ALL BY NAME FROM catalog_target)
    GROUP BY site_id
), runs AS (
    SELECT unnest([1, 2, 3]) AS run_no, site_id, held,
        coalesce(COLUMNS(['inserts', 'updates', 'deletes']), 0)
    FROM sites
    LEFT JOIN (FROM sync_dry_run WHERE feed = 'lineup') USING (site_id)
)
SELECT run_no, site_id,
    held + if(run_no > 1, inserts - deletes, 0) AS visible_rows,
    if(run_no = 2, inserts + updates, 0) AS upserts,
    if(run_no = 2, deletes, 0) AS deletes
FROM runs
