"""Structured Streaming jobs that read from the landing folder.

Late rows are never dropped, and every job can be stopped and resumed from its checkpoint. Resuming
may replay a micro-batch, so all sinks are idempotent.
"""
