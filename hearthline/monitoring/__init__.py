"""Plant monitoring: report file change detection, database freshness checks and furnace status tracking."""
