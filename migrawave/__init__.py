"""Subscriber migration in waves, as Spark jobs.

Selects the subscribers that may move in a wave, reshapes their records into
staging tables, reports missing fields and row-count mismatches, and tracks
what the target system has acknowledged. See `migrawave.jobs` for runnable
jobs and `migrawave.plans.pipeline.WavePipeline` for the staged wave runner.
"""

__version__ = "0.1.0"
