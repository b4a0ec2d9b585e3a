SELECT year, household, earners, earner_class FROM household_rollup
