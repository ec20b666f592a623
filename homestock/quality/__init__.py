"""Data quality checks on the inputs and on how much of the estimate depends on imputed values."""
