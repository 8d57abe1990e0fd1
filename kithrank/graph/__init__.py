"""Contact graph algorithms, implemented as joins and aggregations over the edge list."""
