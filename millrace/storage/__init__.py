"""Storage for job outputs.

Every write belongs to a *load*, such as one micro-batch, and replaying a load is idempotent.
Append-only outputs are stored in directories (`folders`). Outputs that are updated, compacted or expired are
stored in tables managed by Spark's catalog (`tables`) and are modified only through SQL.
"""
