"""Table-level operators: profiling, cleaning, labels, folds, scoring rules and submissions."""
