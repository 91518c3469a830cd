"""Batch jobs that publish tables.

Each takes a session, a ``source`` to read from, an ``output`` folder to publish to and a ``run_id``, and returns what
it published, read back from there. See :class:`branchwork.plans.run.Run` for what these guarantee.
"""
