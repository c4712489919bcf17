"""Streaming jobs. Each keeps a stored table up to date as files arrive; see ``job.StreamJob``."""
