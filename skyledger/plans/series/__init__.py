"""Time series analysis of each station's readings."""
