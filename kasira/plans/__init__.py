"""The bank's table builds, reports, checks, analytics, models and the warehouse refresh."""
