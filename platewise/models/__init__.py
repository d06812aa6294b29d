"""Models trained on the tables. Seeds are fixed, so results are reproducible."""
