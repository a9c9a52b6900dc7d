"""Runnable jobs: each takes a session and the folder holding the stored tables, reads what it
needs and returns the result DataFrame. Scalar parameters derived from the data (a tip height,
the newest month) are computed by a small aggregate first so that the main scan can prune by
partition."""
