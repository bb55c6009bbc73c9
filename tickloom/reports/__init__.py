"""Read-only reports on market data, the quote feed, models and jobs."""
