"""Feature engineering. Data-dependent decisions are made at fit time; transformations are applied lazily."""
