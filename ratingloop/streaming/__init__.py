"""Structured Streaming jobs that incrementally update the store's tables.

None of them uses a watermark, because late ratings must be processed no matter how late they arrive.
"""
