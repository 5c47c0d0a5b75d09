"""The six report tables and their nineteen sections.

Each mart aggregates the sales once, into a rollup with one row per dimension member, and derives
all its sections from it. The rollup is built either from the stored warehouse or directly from
denormalized sales; both produce the same rows.
"""
