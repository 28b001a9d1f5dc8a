"""End-to-end jobs that process an input path or batch load and write the results."""
