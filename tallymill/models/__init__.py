"""Models trained on DataFrames: rating predictors and a formula-based classifier."""
