"""DataFrame -> DataFrame operators: cleaning, exploration, forecasting, ingest planning, clustering."""
