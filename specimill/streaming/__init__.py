"""Streaming jobs whose results do not depend on batch boundaries, arrival order or restarts.

Rows may arrive arbitrarily late and any number of times, which rules out watermarks. Stream state
is therefore stored in tables in the stream's state folder, not in executor state. Every batch is
safe to replay: each of its writes either happens exactly once or is idempotent.
"""
