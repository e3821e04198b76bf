"""I/O for input tables, partitioned layers, page files and scratch space."""
