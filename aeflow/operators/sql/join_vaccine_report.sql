WITH cur_vax AS (SELECT * FROM report_vaccines v WHERE released_at = (SELECT max(w.released_at) FROM report_vaccines w WHERE w.year = v.year)),
cur_rep AS (SELECT * FROM reports r WHERE released_at = (SELECT max(q.released_at) FROM reports q WHERE q.year = r.year))
SELECT v.vaers_id, v.year AS vax_year, v.line_no, v.vax_manu, v.vax_dose_series, r.v_adminby, r.numdays, r.age_yrs
FROM cur_vax v JOIN cur_rep r ON v.vaers_id = r.vaers_id WHERE v.vax_type = 'COVID19'
