"""Models built on the activity log to predict call performance and analyse user behavior."""
