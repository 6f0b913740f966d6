WITH store AS (SELECT * EXCLUDE (written_at) FROM stored_months),
backup AS (SELECT * EXCLUDE (written_at) FROM backup_months),
tagged AS (
    SELECT file_name, 'store' AS tag FROM store
    UNION ALL SELECT file_name, 'backup' FROM backup
    UNION ALL SELECT file_name, 'missing' FROM (FROM store EXCEPT ALL FROM backup)
    UNION ALL SELECT file_name, 'extra' FROM (FROM backup EXCEPT ALL FROM store)
)
SELECT file_name,
       count(*) FILTER (tag = 'store') AS store_rows,
       count(*) FILTER (tag = 'backup') AS backup_rows,
       count(*) FILTER (tag = 'missing') AS missing_rows,
       count(*) FILTER (tag = 'extra') AS extra_rows,
       CASE WHEN backup_rows = 0 THEN 'not_backed_up'
            WHEN store_rows = 0 THEN 'only_in_backup'
            WHEN missing_rows = 0 AND extra_rows = 0 THEN 'same'
            ELSE 'differs' END AS status
FROM tagged
GROUP BY file_name
