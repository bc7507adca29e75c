"""I/O for landing files, stored tables and their catalog names."""
