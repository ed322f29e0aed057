"""Report definitions, with one module per subject area.

Each section of a module defines plain DataFrame transformations, followed by the ``run_`` jobs that read their inputs
from a data directory and, for published reports, write the output. The ``sql`` module has equivalent DuckDB queries,
which the tests use as a reference.
"""
