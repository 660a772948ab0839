"""Batch jobs that apply operators to warehouse tables.

Every job is restartable: rerunning it after any interruption produces the same tables as an
uninterrupted run.
"""
