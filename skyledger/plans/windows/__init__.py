"""Window statistics over archived readings."""
