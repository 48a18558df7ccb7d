"""The four fraud rules and the report that collects their hits."""
