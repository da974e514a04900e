WITH cur_vax AS (SELECT * FROM report_vaccines v WHERE released_at = (SELECT max(w.released_at) FROM report_vaccines w WHERE w.year = v.year)),
cur_rep AS (SELECT * FROM reports r WHERE released_at = (SELECT max(q.released_at) FROM reports q WHERE q.year = r.year)),
first_covid AS (
  SELECT vaers_id, first(vax_manu ORDER BY year, line_no) AS vax_manu, first(vax_dose_series ORDER BY year, line_no) AS dose
  FROM cur_vax WHERE vax_type = 'COVID19' GROUP BY vaers_id),
told AS (
  SELECT vax_manu, CASE WHEN dose IN ('5', '6', '7+') THEN '5+' ELSE dose END AS vax_dose_series,
         EXISTS (SELECT 1 FROM cur_rep r WHERE r.vaers_id = c.vaers_id AND died = 'Y') AS died,
         EXISTS (SELECT 1 FROM cur_rep r WHERE r.vaers_id = c.vaers_id AND l_threat = 'Y') AS l_threat,
         EXISTS (SELECT 1 FROM cur_rep r WHERE r.vaers_id = c.vaers_id AND hospital = 'Y') AS hospital,
         EXISTS (SELECT 1 FROM cur_rep r WHERE r.vaers_id = c.vaers_id AND disable = 'Y') AS disable
  FROM first_covid c
  WHERE vax_manu IS NOT NULL AND dose IS NOT NULL AND vaers_id IN (SELECT vaers_id FROM cur_rep))
SELECT vax_manu, vax_dose_series, count(*) AS reports, count(*) FILTER (died) AS died, count(*) FILTER (l_threat) AS l_threat,
       count(*) FILTER (hospital) AS hospital, count(*) FILTER (disable) AS disable,
       count(*) FILTER (died OR l_threat OR hospital OR disable) AS serious,
       count(*) FILTER (died OR l_threat OR hospital OR disable) / count(*) AS serious_share
FROM told GROUP BY ALL
