"""End-to-end batch jobs, one module per data domain."""
