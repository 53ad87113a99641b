"""A PySpark lakehouse for monthly offence counts by municipality.

Raw CSV releases are loaded into bronze, silver and Data Vault snapshots, with data quality checks
between layers and analytics downstream. See ``README.md`` for an overview, or run
``python -m tallyhouse --help`` to list the jobs.
"""
