"""Generic DataFrame operators for joins, ordering, sampling, statistics and modeling."""
