"""End-to-end pipelines: per-mode recipes, model search, and the job that turns input tables into a submission."""
