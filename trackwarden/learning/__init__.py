"""Machine learning models trained on the catalogue's audio features."""
