WITH cur_sym AS (SELECT * FROM report_symptoms s WHERE released_at = (SELECT max(t.released_at) FROM report_symptoms t WHERE t.year = s.year))
SELECT count(DISTINCT vaers_id) AS n FROM cur_sym
