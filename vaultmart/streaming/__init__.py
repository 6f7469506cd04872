"""Structured Streaming jobs that update warehouse tables as deliveries arrive.

Every ``start_*`` function watches an inbox folder and returns the running query. Deliveries must
land there atomically and in ``delivered_at`` order. Results are then independent of micro-batch
boundaries and restarts.
"""
