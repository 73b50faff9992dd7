"""Brute-force reference implementations of the jobs that cannot be expressed in SQL.

They share no code with the library. Each takes the input tables as lists of dicts and returns rows
as tuples in the job's column order.
"""
