"""Training and hyperparameter tuning of tree ensembles on DataFrames."""
