"""Output sinks: keyed tables in multiple targets, reports, exports, metric points and the audit log."""
