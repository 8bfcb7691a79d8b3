"""Reports on the modelled tables. Each takes DataFrames, stored or not, and writes nothing."""
