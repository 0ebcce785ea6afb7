"""Volume and fees over time, the distribution of payment sizes, and volume lost to failed payments."""
