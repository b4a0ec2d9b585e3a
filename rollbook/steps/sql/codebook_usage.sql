SELECT year, variable, code, caption, count(object_id) AS addresses
FROM municipality_codebook
LEFT JOIN (SELECT year, object_id,
                  unnest(['gemeente_code', 'landsdeel', 'provincie', 'coropgebied', 'stedgem'])
                      AS variable,
                  unnest([gemeente_code, landsdeel::TEXT, provincie::TEXT, coropgebied::TEXT,
                          stedgem::TEXT]) AS code
           FROM address_areas JOIN municipality_metadata USING (year, gemeente_code))
    USING (year, variable, code)
WHERE year BETWEEN 2009 AND 2023
GROUP BY ALL
