"""Structured Streaming forms of the loads.

Sources land as files; each stream reads them in arrival order, a few files per
micro-batch, and hands every micro-batch to the same operators the batch jobs
use. Writes are keyed by the micro-batch's epoch, so a micro-batch that is run
again after a failure replaces its own output, and the checkpoint makes a
restarted stream resume where it stopped.
"""
