"""Structured Streaming versions of the panels, for feeds that deliver files incrementally.

The batch plans are reused unchanged. No watermarks are set: a statistical series can be
revised or backfilled decades later, so late-arriving rows are never dropped.
"""
