SELECT mess_datum,
       CASE WHEN regexp_full_match(mess_datum, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(mess_datum, '%Y-%m-%d %H:%M:%S') END AS measured_at,
       label[4:]::BIGINT AS station_id,
       temperature
FROM wide_readings UNPIVOT (temperature FOR label IN (COLUMNS(* EXCLUDE (mess_datum))))
