"""Models trained on archived readings."""
