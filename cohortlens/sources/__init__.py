"""Table scans, the period calendar, stage snapshots and report sinks."""
