"""DataFrame-to-DataFrame operators that the jobs are made of."""
