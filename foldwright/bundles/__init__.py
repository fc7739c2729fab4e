"""Batch processing of many small datasets.

A *bundle* is a folder containing one dataset with its own schema and prediction task. Running the
table operators per bundle would launch dozens of Spark jobs each, so all bundles are processed in
one set of jobs, keyed by ``bundle_id``.
"""
