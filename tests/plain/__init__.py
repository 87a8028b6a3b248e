"""Slow, row-by-row reference implementations that share no code with the jobs they verify.

A method named after a query returns that query's expected rows as tuples.
"""

from tests.plain.loads import LoadAnswers
from tests.plain.maintenance import MaintenanceReference


class ReferenceResults(LoadAnswers, MaintenanceReference):
    """All reference implementations, evaluated against the tables in one data folder."""
