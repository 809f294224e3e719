"""Full loads: the daily extraction, its individual steps, and catalog registration."""
