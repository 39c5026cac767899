"""Song and artist charts: published rankings, variants and low-cost approximations."""
