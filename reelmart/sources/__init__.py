"""Data sources: the supplier's CSV deliveries, and the Parquet exports, feeds and delivery archive."""
