"""End-to-end jobs that run operators in sequence and write their results."""
