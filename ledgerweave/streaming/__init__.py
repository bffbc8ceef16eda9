"""Structured Streaming jobs that keep the trade fact, daily totals and latest prices current as
landed lines arrive."""
