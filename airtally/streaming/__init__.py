"""Structured Streaming jobs that keep stored datasets up to date as files arrive.

Late rows are always processed, so each result matches its batch counterpart regardless of batch
sizes and restarts. Watermarks therefore must not drop any data, and job state grows without bound.
Most jobs keep their state in Parquet tables alongside their output instead of in Spark's state
store: this is cheaper, and a stream without stateful operators can still use adaptive query
execution, which handles skewed join keys.
"""
