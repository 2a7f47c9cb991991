"""Structured Streaming jobs that keep warehouse tables current while
order headers and lines arrive."""
