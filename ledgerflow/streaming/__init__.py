"""The transaction event stream: decoding, archive, time-series points and dashboard metrics.

Every transformation here is a ``DataFrame -> DataFrame`` function that works
on a batch DataFrame and on a streaming one; :mod:`ledgerflow.streaming.jobs`
wires them into checkpointed Structured Streaming queries.
"""
