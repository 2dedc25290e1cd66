"""Column-level functions: clocks, calendar parts and labels."""
