"""Tables maintained incrementally with Structured Streaming.

Feeds contain duplicates and can arrive weeks late, so these jobs never drop late data. Micro-batch
writes are idempotent, which lets a job safely resume from its checkpoint after a restart.
"""
