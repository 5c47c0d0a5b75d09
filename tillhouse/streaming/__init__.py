"""Structured Streaming jobs that update tables incrementally as files arrive.

No job uses a watermark, so late-arriving sales are never dropped. Each job can be stopped and
restarted at any point without losing or duplicating rows.
"""
