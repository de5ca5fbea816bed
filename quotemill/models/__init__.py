"""ML models. Training is distributed and produces a small set of parameters; scoring is a column expression."""
