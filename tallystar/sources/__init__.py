"""I/O for input tables, CSV files, versioned output and scratch storage."""
