"""Models built on the price history: staging, the two marts, their reports and data quality checks."""
