"""DataFrame transforms that turn tweets into serving tables, and requests into recommendations."""
