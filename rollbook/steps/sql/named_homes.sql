SELECT h.year, label, gemeente_code, provincie,
       m.caption AS gemeente_code_name, p.caption AS provincie_name
FROM homes_with_regions h
LEFT JOIN municipality_codebook m
    ON m.year = h.year AND m.variable = 'gemeente_code' AND m.code = gemeente_code
LEFT JOIN municipality_codebook p
    ON p.year = h.year AND p.variable = 'provincie' AND p.code = provincie::TEXT
