"""eventlens: event-log analytics as composable Spark DataFrame jobs.

Operators are plain functions from DataFrame to DataFrame. Order-sensitive
operators take the order explicitly (an arrival sequence number, ``seq``),
because Spark has no arrival order of its own. Jobs in ``eventlens.plans``
read the typed event logs from a folder and return result DataFrames;
``eventlens.streaming`` runs the same logic as Structured Streaming queries.
"""

__all__ = ["session"]
