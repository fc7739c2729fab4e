"""Preprocessing, learners, cross-validation and ensembles."""
