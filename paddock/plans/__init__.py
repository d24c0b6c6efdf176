"""Jobs: each is a DataFrame function plus, where it stores a table, one sink call."""
