"""DataFrame operators shared by the jobs: de-duplication, quantiles, ranking, profiling."""
