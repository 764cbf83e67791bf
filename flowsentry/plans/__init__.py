"""End-to-end jobs that combine operators, write their outputs and return a summary."""
