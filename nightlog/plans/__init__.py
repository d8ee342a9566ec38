"""Runnable jobs: each takes ``(spark, base)``, where ``base`` is the folder holding the
tables, reads what it needs, runs the operators and returns a DataFrame. Jobs that
persist results write under a fresh folder below the session's output root (see
``nightlog.session``) and return what they wrote, read back."""
