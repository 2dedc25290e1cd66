"""DataFrame-level operators over trip rows, file listings and ledgers."""
