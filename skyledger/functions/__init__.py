"""Column expressions: codecs, time, units, plausibility checks and distances."""
