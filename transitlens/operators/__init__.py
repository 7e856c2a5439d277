"""DataFrame operators: cleaning, star schema, reports, quality and forecasting."""
