"""Data quality checks on the exports: profiling, invalid values, referential integrity and late-arriving rows."""
