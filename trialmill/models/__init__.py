"""Models trained on the registry: regression, prediction, forecasting, synonyms and themes."""
