"""Streaming jobs that update tables as rows arrive.

No job uses a watermark, so late rows are never dropped. Every write is idempotent, so replaying a
micro-batch after a restart neither loses nor duplicates rows.
"""
