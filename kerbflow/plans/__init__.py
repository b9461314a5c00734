"""Jobs and reports, organised by domain.

Each domain has DataFrame transformations, a `queries` module that runs them on a data directory,
and a `sql` directory with the equivalent plain SQL queries.
"""
