"""Incrementally maintained tables, used by the update jobs and streams.

A merge writes only the rows changed by its batch. Merges are idempotent, and an interrupted merge is
completed by the next one.
"""
