"""Extract, transform and load the market listing into the history table, and audit each step."""
