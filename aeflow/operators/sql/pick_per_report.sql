WITH cur_vax AS (SELECT * FROM report_vaccines v WHERE released_at = (SELECT max(w.released_at) FROM report_vaccines w WHERE w.year = v.year))
SELECT vaers_id, min(year) AS year,
       first(line_no ORDER BY year, line_no) AS line_no,
       first(vax_manu ORDER BY year, line_no) AS vax_manu,
       first(vax_dose_series ORDER BY year, line_no) AS vax_dose_series
FROM cur_vax WHERE vax_type = 'COVID19' GROUP BY vaers_id
