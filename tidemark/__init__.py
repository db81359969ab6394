"""tidemark: a Spark-native lakehouse for market price snapshots.

Captured quote responses land in Bronze as JSON envelopes, Silver flattens the
tracked assets into price and volume columns, Gold adds typed times, UTC dates
and total volume, and the analytics compute the market page's KPIs, series and
reports as distributed DataFrame jobs.  Structured Streaming keeps the tables
and figures current as new data arrives.
"""

from tidemark.schemas import DEFAULT_ASSETS, GOLD, SILVER

__all__ = ["DEFAULT_ASSETS", "GOLD", "SILVER"]
