"""DataFrame-to-DataFrame operators. Each processes the whole fleet without writing to storage."""
