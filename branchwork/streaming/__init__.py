"""Streaming jobs that update tables incrementally as source files arrive.

Each job takes a session, a ``source`` directory to watch and an ``output`` directory, processes the files added since
its last run, and returns its table. See :mod:`branchwork.streaming.batches` for options and processing guarantees.
"""
