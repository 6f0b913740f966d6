SELECT *, NOT EXISTS (SELECT 1 FROM stored_months AS stored
                      WHERE stored.station_id IS NOT DISTINCT FROM lost.station_id
                        AND stored.year_month IS NOT DISTINCT FROM lost.year_month)
          AS key_was_missing
FROM backup_months AS lost
WHERE file_name NOT IN (SELECT file_name FROM stored_months)
