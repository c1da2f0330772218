"""Structured Streaming jobs. Each ``start_*`` function returns a running query with a durable checkpoint.

With a trigger ``interval`` such as ``"1 second"``, a query runs until stopped. Without one, it processes
the available data and terminates. Queries that use timers always run until stopped.
"""
