"""Generic DataFrame operators: relational steps, ranking, ordering and graphs."""
