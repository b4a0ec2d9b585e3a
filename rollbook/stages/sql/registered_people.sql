-- Labels with an address on the eve of the year, and whether they had died by its 1 January.
SELECT DISTINCT year, label,
       EXISTS (SELECT 1 FROM deaths d
               WHERE d.label = s.label AND d.death_date <= year || '0101') AS dead
FROM study_years
JOIN address_spells s ON (year - 1) || '1231' BETWEEN valid_from AND valid_to
