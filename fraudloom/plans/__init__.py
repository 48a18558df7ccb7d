"""Jobs that write to a warehouse. Every step is idempotent, so an interrupted job can safely be rerun."""
