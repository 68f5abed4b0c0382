"""End-to-end jobs that compose the operators."""
