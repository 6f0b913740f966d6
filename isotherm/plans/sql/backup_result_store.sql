SELECT * FROM stored_months
UNION ALL
SELECT * FROM backup_months ANTI JOIN stored_months USING (file_name)
