"""Structured Streaming jobs that incrementally update warehouse tables as files arrive.

No job sets a watermark, because rows can arrive days late and must never be dropped.
"""
