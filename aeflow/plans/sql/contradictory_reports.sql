WITH r AS (
    SELECT vaers_id, numdays, age_yrs, cage_yr,
           CASE WHEN regexp_full_match(vax_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(vax_date, '%m/%d/%Y')::DATE END AS vaxed,
           CASE WHEN regexp_full_match(onset_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(onset_date, '%m/%d/%Y')::DATE END AS onset,
           CASE WHEN regexp_full_match(recvdate, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(recvdate, '%m/%d/%Y')::DATE END AS received
    FROM reports t WHERE released_at = (SELECT max(released_at) FROM reports WHERE year = t.year)
), v AS (
    SELECT vaers_id, vax_type FROM report_vaccines t
    WHERE released_at = (SELECT max(released_at) FROM report_vaccines WHERE year = t.year)
), s AS (
    SELECT vaers_id FROM report_symptoms t
    WHERE released_at = (SELECT max(released_at) FROM report_symptoms WHERE year = t.year)
)
SELECT vaers_id, 'order' AS problem FROM r WHERE onset < vaxed OR vaxed > received OR onset > received
UNION SELECT vaers_id, 'interval' FROM r WHERE numdays <> onset - vaxed
UNION SELECT vaers_id, 'age' FROM r WHERE abs(age_yrs - cage_yr) >= 1
UNION SELECT vaers_id, 'early' FROM r WHERE year(vaxed) < 2020 AND vaers_id IN (SELECT vaers_id FROM v WHERE vax_type = 'COVID19')
UNION SELECT vaers_id, 'no_report' FROM (SELECT vaers_id FROM v UNION SELECT vaers_id FROM s) WHERE vaers_id NOT IN (SELECT vaers_id FROM r)
