"""DataFrame-to-DataFrame operators: revisions, unfolding, ledger analytics, graph building,
graph traversal and verification."""
