"""Plans: the marketplace preset (tables, rules, stages), the batch job and the reports built on it."""
