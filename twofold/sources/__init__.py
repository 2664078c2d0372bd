"""Read raw input files, and write tables so that an interrupted job never leaves one partially written."""
