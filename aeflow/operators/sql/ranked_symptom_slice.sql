WITH cur_vax AS (SELECT * FROM report_vaccines v WHERE released_at = (SELECT max(w.released_at) FROM report_vaccines w WHERE w.year = v.year)),
cur_sym AS (SELECT * FROM report_symptoms s WHERE released_at = (SELECT max(t.released_at) FROM report_symptoms t WHERE t.year = s.year)),
first_covid AS (
  SELECT vaers_id, first(vax_manu ORDER BY year, line_no) AS vax_manu,
         first(vax_dose_series ORDER BY year, line_no) AS dose, count(*) AS n_vax
  FROM cur_vax WHERE vax_type = 'COVID19' GROUP BY vaers_id),
cohorts AS (
  SELECT vaers_id, vax_manu,
         CASE WHEN dose IN ('5', '6', '7+') THEN '5+' ELSE dose END AS vax_dose_series
  FROM first_covid WHERE vax_manu IS NOT NULL AND dose IS NOT NULL),
mentions AS (
  SELECT c.vax_manu, c.vax_dose_series, lower(regexp_replace(t.term, '^\s+|\s+$', '', 'g')) AS cleaned_symptoms
  FROM cur_sym s JOIN cohorts c ON s.vaers_id = c.vaers_id,
       unnest([s.symptom1, s.symptom2, s.symptom3, s.symptom4, s.symptom5]) AS t(term)
  WHERE t.term IS NOT NULL),
counts AS (
  SELECT vax_manu, vax_dose_series, cleaned_symptoms, count(*) AS symptom_count
  FROM mentions WHERE cleaned_symptoms <> '' GROUP BY ALL),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY vax_manu, vax_dose_series
                                    ORDER BY symptom_count DESC, cleaned_symptoms COLLATE C) AS INTEGER) AS row
  FROM counts)
SELECT row AS pos, cleaned_symptoms AS Symptom, symptom_count AS Count FROM ranked
WHERE row <= 10 AND vax_manu = 'MODERNA' AND vax_dose_series = '1'
