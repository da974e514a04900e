WITH cur_sym AS (SELECT * FROM report_symptoms s WHERE released_at = (SELECT max(t.released_at) FROM report_symptoms t WHERE t.year = s.year))
SELECT vaers_id, line_no,
       coalesce(symptom1, '') || ', ' || coalesce(symptom2, '') || ', ' || coalesce(symptom3, '') || ', '
       || coalesce(symptom4, '') || ', ' || coalesce(symptom5, '') AS joined
FROM cur_sym
