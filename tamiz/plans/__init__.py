"""End-to-end jobs that combine operators and store their results."""
