"""Persisted tables that are updated incrementally, batch by batch.

Batches may arrive out of order, overlap or be redelivered, and an interrupted merge is safe to
retry. The table always converges to the result of a full rebuild from all delivered data.
"""
