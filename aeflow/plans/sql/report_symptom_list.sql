WITH cur_vax AS (SELECT * FROM report_vaccines v WHERE released_at = (SELECT max(w.released_at) FROM report_vaccines w WHERE w.year = v.year)),
cur_sym AS (SELECT * FROM report_symptoms s WHERE released_at = (SELECT max(t.released_at) FROM report_symptoms t WHERE t.year = s.year))
SELECT vaers_id, first(year ORDER BY year, line_no) AS year,
       string_agg(coalesce(symptom1, ''), ', ' ORDER BY year, line_no) || ', ' ||
       string_agg(coalesce(symptom2, ''), ', ' ORDER BY year, line_no) || ', ' ||
       string_agg(coalesce(symptom3, ''), ', ' ORDER BY year, line_no) || ', ' ||
       string_agg(coalesce(symptom4, ''), ', ' ORDER BY year, line_no) || ', ' ||
       string_agg(coalesce(symptom5, ''), ', ' ORDER BY year, line_no) AS all_symptoms
FROM cur_sym
WHERE vaers_id IN (SELECT vaers_id FROM cur_vax WHERE vax_type = 'COVID19')
GROUP BY vaers_id
