"""Machine learning models trained on comments."""
