"""Sessions, shared scratch space and file-system access for the jobs."""
