WITH cur_sym AS (SELECT * FROM report_symptoms s WHERE released_at = (SELECT max(t.released_at) FROM report_symptoms t WHERE t.year = s.year))
SELECT vaers_id,
       string_agg(coalesce(symptom1, ''), ', ' ORDER BY year, line_no) AS slot1,
       string_agg(coalesce(symptom2, ''), ', ' ORDER BY year, line_no) AS slot2,
       string_agg(coalesce(symptom3, ''), ', ' ORDER BY year, line_no) AS slot3,
       string_agg(coalesce(symptom4, ''), ', ' ORDER BY year, line_no) AS slot4,
       string_agg(coalesce(symptom5, ''), ', ' ORDER BY year, line_no) AS slot5
FROM cur_sym GROUP BY vaers_id
