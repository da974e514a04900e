WITH cur_vax AS (SELECT * FROM report_vaccines v WHERE released_at = (SELECT max(w.released_at) FROM report_vaccines w WHERE w.year = v.year)),
cur_rep AS (SELECT * FROM reports r WHERE released_at = (SELECT max(q.released_at) FROM reports q WHERE q.year = r.year)),
extract AS (
  SELECT v.vax_manu,
         CASE WHEN v.vax_dose_series IN ('5', '6', '7+') THEN '5+' ELSE v.vax_dose_series END AS vax_dose_series,
         CASE r.v_adminby WHEN 'PVT' THEN 'Private' WHEN 'PHM' THEN 'Pharmacy' WHEN 'MIL' THEN 'Military'
              WHEN 'OTH' THEN 'Other' WHEN 'PUB' THEN 'Public' WHEN 'WRK' THEN 'Workplace Clinic'
              WHEN 'UNK' THEN 'Unknown' WHEN 'SEN' THEN 'Nursing Home' WHEN 'SCH' THEN 'School'
              ELSE r.v_adminby END AS v_adminby,
         r.vax_date, r.numdays, r.age_yrs, v.vaers_id
  FROM cur_vax v JOIN cur_rep r ON v.vaers_id = r.vaers_id
  WHERE v.vax_type = 'COVID19' AND v.vax_dose_series IS NOT NULL AND r.v_adminby IS NOT NULL
    AND r.numdays IS NOT NULL AND r.age_yrs IS NOT NULL AND r.vax_date IS NOT NULL),
summary AS (
  SELECT vax_manu, vax_dose_series, v_adminby,
         avg(numdays) AS avg_onset, stddev_samp(numdays) AS std_onset,
         avg(age_yrs) AS avg_age, stddev_samp(age_yrs) AS std_age, count(vaers_id) AS cases
  FROM extract GROUP BY vax_manu, vax_dose_series, v_adminby)
SELECT 'dose' AS dimension, vax_manu, vax_dose_series AS value, sum(cases)::BIGINT AS cases FROM summary GROUP BY vax_manu, vax_dose_series
UNION ALL
SELECT 'site' AS dimension, vax_manu, v_adminby AS value, sum(cases)::BIGINT AS cases FROM summary GROUP BY vax_manu, v_adminby
