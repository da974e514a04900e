WITH cur_vax AS (SELECT * FROM report_vaccines v WHERE released_at = (SELECT max(w.released_at) FROM report_vaccines w WHERE w.year = v.year)),
counts AS (SELECT vax_dose_series, count(*) AS count FROM cur_vax WHERE vax_dose_series IS NOT NULL GROUP BY vax_dose_series)
SELECT vax_dose_series, count,
       CAST(row_number() OVER (ORDER BY count DESC, vax_dose_series COLLATE C) AS INTEGER) AS pos
FROM counts
