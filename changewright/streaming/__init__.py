"""Structured Streaming versions of the batch jobs.

Each entry point starts a stream and returns its `StreamingQuery`. With a trigger `interval`, such
as "1 minute", the stream runs until it is stopped. Without one, it processes the available data
and terminates, which suits scheduled runs. Restarting with the same output resumes from the
checkpoint. Late records are never dropped, so no stream uses a watermark.
"""
