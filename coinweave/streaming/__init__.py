"""Structured Streaming jobs. Each micro-batch is written under its own batch folder and made
visible by a commit marker (see ``coinweave.sources.batches``); the stream checkpoint records
progress, so a stopped job restarts after its last committed batch and a replayed batch
overwrites only its own folders."""
