"""Reusable DataFrame transformations.

The decoders (`decoding`, `points`, `records`, `readings`, `reports`, `documents`) never shuffle and produce
the same rows for batch and streaming input. The relational operators (`ordered`, `ranks`, `joins`, `groups`,
`components`) keep partitions balanced under heavy key skew.
"""
