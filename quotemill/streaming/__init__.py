"""Structured Streaming jobs that update warehouse tables as input files arrive.

No job uses an event-time watermark, which would treat backfills and new funds' history as late.
Micro-batches are idempotent, so a restart neither loses nor duplicates input.
"""
