WITH cur_rep AS (SELECT * FROM reports r WHERE released_at = (SELECT max(q.released_at) FROM reports q WHERE q.year = r.year)),
cur_sym AS (SELECT * FROM report_symptoms s WHERE released_at = (SELECT max(t.released_at) FROM report_symptoms t WHERE t.year = s.year)),
coded AS (
  SELECT DISTINCT vaers_id, lower(array_to_string(regexp_extract_all(t.slot, '[\p{L}\p{M}\p{Nd}]+'), ' ')) AS term
  FROM cur_sym, unnest([symptom1, symptom2, symptom3, symptom4, symptom5]) AS t(slot) WHERE t.slot IS NOT NULL),
told AS (
  SELECT vaers_id, ' ' || lower(array_to_string(regexp_extract_all(symptom_text, '[\p{L}\p{M}\p{Nd}]+'), ' ')) || ' ' AS words
  FROM cur_rep WHERE symptom_text IS NOT NULL),
named AS (
  SELECT DISTINCT vaers_id, term
  FROM told JOIN (SELECT DISTINCT term FROM coded WHERE term <> '') ON contains(words, ' ' || term || ' '))
SELECT term, count(*) AS named, count(*) FILTER ((vaers_id, term) NOT IN (SELECT (vaers_id, term) FROM coded)) AS uncoded
FROM named GROUP BY term
