"""Streaming jobs. Each ``start_*`` function returns a running :class:`~skyledger.streaming.runtime.Job`."""
