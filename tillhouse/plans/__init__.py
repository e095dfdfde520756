"""DataFrame plans for the silver and gold tables. Jobs publish them, and queries can use them directly."""
