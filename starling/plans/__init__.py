"""End-to-end jobs that read tables, run operators and write outputs."""
