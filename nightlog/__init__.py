"""nightlog: Spark jobs for observatory operation logs grouped into traces.

A trace is the log of one observation, keyed by ``(instrument, period, trace_id)``.
The library reads three log sources (instrument, subsystem and telescope lines)
and the observation table, and offers DataFrame transforms for timelines, text
search and normalisation, trace summaries, command-flow reconstruction and
error prediction (Naive Bayes against lexicon sentiment scores).

Subpackages:

* ``sources``   -- reading the tables with declared schemas, and the stores.
* ``functions`` -- column expressions (event text, digit removal, tokens).
* ``operators`` -- DataFrame -> DataFrame transforms.
* ``plans``     -- runnable jobs of ``(spark, base_dir)`` that read, compute and write.
* ``streaming`` -- Structured Streaming versions of ingestion and status jobs.
"""

__all__ = ["schema"]
