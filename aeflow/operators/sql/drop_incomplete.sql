WITH cur_rep AS (SELECT * FROM reports r WHERE released_at = (SELECT max(q.released_at) FROM reports q WHERE q.year = r.year))
SELECT vaers_id, numdays, age_yrs, vax_date, v_adminby FROM cur_rep
WHERE numdays IS NOT NULL AND age_yrs IS NOT NULL AND vax_date IS NOT NULL AND v_adminby IS NOT NULL
