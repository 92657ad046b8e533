"""I/O for input tables, raw trace directories, stage outputs and incrementally updated tables."""
