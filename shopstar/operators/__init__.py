"""DataFrame operators: cleaning steps, the entity cleaners, the star model,
the reports and the data-quality checks."""
