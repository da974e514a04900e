WITH cur_vax AS (SELECT * FROM report_vaccines v WHERE released_at = (SELECT max(w.released_at) FROM report_vaccines w WHERE w.year = v.year))
SELECT DISTINCT vax_manu FROM cur_vax
