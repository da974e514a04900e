WITH cur_vax AS (SELECT * FROM report_vaccines v WHERE released_at = (SELECT max(w.released_at) FROM report_vaccines w WHERE w.year = v.year)),
cur_sym AS (SELECT * FROM report_symptoms s WHERE released_at = (SELECT max(t.released_at) FROM report_symptoms t WHERE t.year = s.year))
SELECT s.vaers_id, s.year, s.line_no AS sym_line_no, v.line_no AS vax_line_no, v.vax_manu, v.vax_dose_series, s.symptom1
FROM cur_sym s JOIN cur_vax v ON s.vaers_id = v.vaers_id WHERE v.vax_type = 'COVID19'
