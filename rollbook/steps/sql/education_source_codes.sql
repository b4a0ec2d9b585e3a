SELECT year, label, educ_weight, source_code FROM recoded_education
