"""Star schema definitions, merge logic for staged rows, and the load run log."""
