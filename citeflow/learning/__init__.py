"""Models trained on titles and abstracts. Each model is saved, and predictions are made from the saved copy."""
