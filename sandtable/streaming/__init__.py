"""Structured Streaming jobs.

Each module exposes ``start``, which takes a streaming DataFrame and a store and returns the running
queries, and ``result``, which reads the output committed so far.
"""
