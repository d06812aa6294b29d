"""Text corpus preprocessing for language model training. Nothing else in platewise depends on this package."""
