WITH cur_vax AS (SELECT * FROM report_vaccines v WHERE released_at = (SELECT max(w.released_at) FROM report_vaccines w WHERE w.year = v.year)),
cur_sym AS (SELECT * FROM report_symptoms s WHERE released_at = (SELECT max(t.released_at) FROM report_symptoms t WHERE t.year = s.year)),
terms AS (
  SELECT DISTINCT vaers_id, lower(regexp_replace(t.term, '^\s+|\s+$', '', 'g')) AS term
  FROM cur_sym, unnest([symptom1, symptom2, symptom3, symptom4, symptom5]) AS t(term)
  WHERE regexp_replace(t.term, '^\s+|\s+$', '', 'g') <> '' AND vaers_id IN (SELECT vaers_id FROM cur_vax)),
types AS (SELECT DISTINCT vaers_id, vax_type FROM cur_vax WHERE vaers_id IN (SELECT vaers_id FROM terms)),
counts AS (
  SELECT vax_type, term, count(*) AS reports,
         (SELECT count(*) FROM types u WHERE u.vax_type = y.vax_type) AS type_reports,
         (SELECT count(*) FROM terms u WHERE u.term = t.term) AS term_reports
  FROM terms t JOIN types y USING (vaers_id) GROUP BY vax_type, term)
SELECT vax_type, term AS cleaned_symptoms, reports, type_reports, term_reports,
       CASE WHEN term_reports > reports THEN (reports / type_reports) / ((term_reports - reports)
         / ((SELECT count(DISTINCT vaers_id) FROM terms) - type_reports)) END AS prr
FROM counts
