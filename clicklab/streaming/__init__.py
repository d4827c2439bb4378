"""Structured Streaming versions of the incremental jobs.

The raw event log arrives as files in a landing folder (one or more per collector
flush, in arrival order). Each job reads it with the file source, applies the same
cleaning expressions as the batch job, and keeps its progress in a checkpoint folder
so a stopped job resumes where it left off without losing or repeating rows:

* file sinks (clean events, quarantine) commit through their metadata log, so readers only
  ever see whole micro-batches;
* running counts keep their state in the checkpoint and write full snapshots;
* marts, sessions and daily users append what each micro-batch changes to a folder of its
  own, which a replayed batch replaces, and are put together when they are read.
"""
