"""Structured Streaming jobs: workbook extraction as files land, and
position spells maintained as staged rows arrive."""
