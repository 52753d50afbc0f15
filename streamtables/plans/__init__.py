"""Plans: the named jobs, each a function of (spark, folder of input tables, parameters)."""
