WITH cur_rep AS (SELECT * FROM reports r WHERE released_at = (SELECT max(q.released_at) FROM reports q WHERE q.year = r.year))
SELECT CAST(row_number() OVER (ORDER BY vaers_id, released_at) AS INTEGER) AS pos, vaers_id, recvdate, age_yrs, v_adminby
FROM cur_rep ORDER BY vaers_id, released_at LIMIT 5
