"""Models fitted on the panel: imputation, regression, prediction and typology."""
