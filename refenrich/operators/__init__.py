"""DataFrame -> DataFrame building blocks the jobs are composed of."""
