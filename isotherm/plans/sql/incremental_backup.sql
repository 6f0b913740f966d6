WITH store AS (SELECT * EXCLUDE (written_at) FROM stored_months),
backup AS (SELECT * EXCLUDE (written_at) FROM backup_months),
unequal AS ((FROM store EXCEPT ALL FROM backup) UNION ALL (FROM backup EXCEPT ALL FROM store)),
files AS (
    SELECT file_name, in_store, in_backup, file_name IN (SELECT file_name FROM unequal) AS differs
    FROM (SELECT file_name, count(*) AS in_store FROM store GROUP BY file_name)
    FULL JOIN (SELECT file_name, count(*) AS in_backup FROM backup GROUP BY file_name)
    USING (file_name)
)
SELECT file_name,
       CASE WHEN in_backup IS NULL THEN 'copied'
            WHEN in_store IS NULL THEN 'kept'
            WHEN differs THEN 'replaced'
            ELSE 'skipped' END AS action,
       coalesce(in_backup, 0) AS rows_before,
       if(differs, coalesce(in_store, 0), 0) AS rows_copied,
       coalesce(in_store, in_backup) AS rows_after
FROM files
