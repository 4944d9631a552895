"""Structured Streaming jobs over landing folders.

Receipts can be posted a year late and must still be counted, so these jobs do not use watermarks. Each maintains
aggregates that can be merged in any order, so results do not depend on micro-batch boundaries.
"""
