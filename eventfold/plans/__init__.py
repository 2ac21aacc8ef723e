"""Plans: the jobs, each a DataFrame-to-DataFrame function over the logs."""
