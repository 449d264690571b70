"""DataFrame-in, DataFrame-out operators that the jobs compose."""
