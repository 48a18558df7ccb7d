"""Data sources: feed files and their inboxes, master data, and directories of Parquet tables."""
