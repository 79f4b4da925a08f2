"""Structured Streaming jobs whose results do not depend on row order, batching or restarts.

Rows and their duplicates may arrive arbitrarily late and must still be processed, so no job uses a
watermark. Aggregation-only jobs track keys in Spark's state store. Jobs with joins join each
micro-batch against stored tables, because Spark cannot split a skewed key in a stateful streaming
join.
"""
