"""End-to-end jobs that read and write data directories: generate, clean, publish and report."""
