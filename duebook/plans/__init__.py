"""Jobs that modify a warehouse: loads, rebuilds, publishing and archiving."""
