"""End-to-end reports and table-folder jobs."""
