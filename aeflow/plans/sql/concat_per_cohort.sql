WITH cur_vax AS (SELECT * FROM report_vaccines v WHERE released_at = (SELECT max(w.released_at) FROM report_vaccines w WHERE w.year = v.year)),
cur_sym AS (SELECT * FROM report_symptoms s WHERE released_at = (SELECT max(t.released_at) FROM report_symptoms t WHERE t.year = s.year)),
first_covid AS (
  SELECT vaers_id, first(vax_manu ORDER BY year, line_no) AS vax_manu,
         first(vax_dose_series ORDER BY year, line_no) AS dose, count(*) AS n_vax
  FROM cur_vax WHERE vax_type = 'COVID19' GROUP BY vaers_id),
ade AS (
  SELECT s.vaers_id,
         first(s.year ORDER BY s.year, s.line_no) AS year,
         any_value(c.vax_manu) AS vax_manu,
         any_value(CASE WHEN c.dose IN ('5', '6', '7+') THEN '5+' ELSE c.dose END) AS vax_dose_series,
         string_agg(array_to_string(list_transform(range(c.n_vax), lambda i: coalesce(s.symptom1, '')), ', '), ', ' ORDER BY s.year, s.line_no) || ', ' ||
         string_agg(array_to_string(list_transform(range(c.n_vax), lambda i: coalesce(s.symptom2, '')), ', '), ', ' ORDER BY s.year, s.line_no) || ', ' ||
         string_agg(array_to_string(list_transform(range(c.n_vax), lambda i: coalesce(s.symptom3, '')), ', '), ', ' ORDER BY s.year, s.line_no) || ', ' ||
         string_agg(array_to_string(list_transform(range(c.n_vax), lambda i: coalesce(s.symptom4, '')), ', '), ', ' ORDER BY s.year, s.line_no) || ', ' ||
         string_agg(array_to_string(list_transform(range(c.n_vax), lambda i: coalesce(s.symptom5, '')), ', '), ', ' ORDER BY s.year, s.line_no) AS all_symptoms
  FROM cur_sym s JOIN first_covid c ON s.vaers_id = c.vaers_id
  WHERE c.vax_manu IS NOT NULL AND c.dose IS NOT NULL
  GROUP BY s.vaers_id)
SELECT vax_manu, vax_dose_series, string_agg(all_symptoms, ',' ORDER BY vaers_id) AS symptoms
FROM ade GROUP BY vax_manu, vax_dose_series
