"""End-to-end jobs that combine sources, operators and streams and store their results."""
