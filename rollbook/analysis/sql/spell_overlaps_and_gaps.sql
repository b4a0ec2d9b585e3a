SELECT row_no, label, first_day AS start_date, covered_to,
       CASE WHEN first_day <= covered_to THEN 'overlap' ELSE 'gap' END AS kind,
       CASE WHEN first_day <= covered_to THEN least(last_day, covered_to) - first_day + 1
            ELSE first_day - covered_to - 1 END::INT AS days
FROM (SELECT *, max(last_day) OVER (PARTITION BY label ORDER BY first_day, row_no
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_to
      FROM dated_stays)
WHERE first_day <> covered_to + 1
