WITH cur_vax AS (SELECT * FROM report_vaccines v WHERE released_at = (SELECT max(w.released_at) FROM report_vaccines w WHERE w.year = v.year)),
cur_sym AS (SELECT * FROM report_symptoms s WHERE released_at = (SELECT max(t.released_at) FROM report_symptoms t WHERE t.year = s.year))
SELECT vaers_id, year, line_no, symptom1 FROM cur_sym
WHERE vaers_id IN (SELECT vaers_id FROM cur_vax WHERE vax_type = 'COVID19')
