WITH cur_vax AS (SELECT * FROM report_vaccines v WHERE released_at = (SELECT max(w.released_at) FROM report_vaccines w WHERE w.year = v.year)),
cur_rep AS (SELECT * FROM reports r WHERE released_at = (SELECT max(q.released_at) FROM reports q WHERE q.year = r.year)),
cur_sym AS (SELECT * FROM report_symptoms s WHERE released_at = (SELECT max(t.released_at) FROM report_symptoms t WHERE t.year = s.year))
SELECT 'reports' AS table_name, vaers_id, year, released_at, CAST(NULL AS BIGINT) AS line_no FROM cur_rep
UNION ALL SELECT 'report_vaccines', vaers_id, year, released_at, line_no FROM cur_vax
UNION ALL SELECT 'report_symptoms', vaers_id, year, released_at, line_no FROM cur_sym
