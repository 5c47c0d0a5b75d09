"""Incrementally load point-of-sale feed deliveries into existing tables without a full rebuild.

All jobs are idempotent: rerunning with the same or an overlapping delivery adds no duplicates,
so a partial failure is recovered by rerunning the job. Run only one job per table at a time.
"""
