"""Jobs: each reads the landed tables of a data folder, runs the operators
and returns (and, where it says so, stores) its result."""
