"""Table maintenance jobs: merges, migrations and rewrites."""
