WITH cur_rep AS (SELECT * FROM reports r WHERE released_at = (SELECT max(q.released_at) FROM reports q WHERE q.year = r.year))
SELECT vaers_id, released_at,
       CASE v_adminby WHEN 'PVT' THEN 'Private' WHEN 'PHM' THEN 'Pharmacy' WHEN 'MIL' THEN 'Military'
            WHEN 'OTH' THEN 'Other' WHEN 'PUB' THEN 'Public' WHEN 'WRK' THEN 'Workplace Clinic'
            WHEN 'UNK' THEN 'Unknown' WHEN 'SEN' THEN 'Nursing Home' WHEN 'SCH' THEN 'School'
            ELSE v_adminby END AS v_adminby
FROM cur_rep
