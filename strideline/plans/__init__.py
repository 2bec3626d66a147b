"""End-to-end jobs and report queries over the stored tables."""
