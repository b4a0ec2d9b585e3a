SELECT year, label, educ_weight, educ_level FROM recoded_education WHERE kept
