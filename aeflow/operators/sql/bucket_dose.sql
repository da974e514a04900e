WITH cur_vax AS (SELECT * FROM report_vaccines v WHERE released_at = (SELECT max(w.released_at) FROM report_vaccines w WHERE w.year = v.year))
SELECT vaers_id, line_no, vax_dose_series,
       CASE WHEN vax_dose_series IN ('5', '6', '7+') THEN '5+' ELSE vax_dose_series END AS dose_bucket
FROM cur_vax
