"""Writers: counter deltas, versioned tables, SQL tables and the console."""
