"""Ready-to-run jobs for the booking, ticket, listing and bundle tables.

Each job takes a SparkSession and a directory of Parquet tables, and returns a DataFrame. Jobs that
write files accept an optional ``output`` directory, which defaults to a new one under the shared
directory. Rerunning with the same output directory overwrites submissions and reports, but never
Parquet tables.
"""
