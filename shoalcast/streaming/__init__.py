"""Streaming jobs that update stored tables as files arrive. Late data is never dropped."""
