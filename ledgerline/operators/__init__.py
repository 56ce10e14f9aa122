"""Business rules as DataFrame-in, DataFrame-out functions."""
