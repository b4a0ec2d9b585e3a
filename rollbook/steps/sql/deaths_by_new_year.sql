SELECT year, label, death_date FROM study_years JOIN deaths ON death_date <= year || '0101'
