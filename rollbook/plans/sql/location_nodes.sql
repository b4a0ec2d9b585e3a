SELECT year, label, household_change_year, gemeente_code, wijk_code, buurt_code FROM located_spells
