"""Brute-force reference implementations of the jobs, in row-by-row Python that shares no code with the library.

Each takes a ``Tables`` object and yields the job's output rows as dictionaries. Timestamps are naive UTC datetimes.
"""
