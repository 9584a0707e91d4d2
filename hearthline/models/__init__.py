"""Model fitting and estimation jobs. Models are fitted on Spark using the full dataset."""
