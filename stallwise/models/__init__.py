"""Models trained on the seller's historical data instead of configured manually."""
