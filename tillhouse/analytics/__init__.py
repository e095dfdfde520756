"""Analytics computed from silver because they need a finer grain than the gold tables provide."""
