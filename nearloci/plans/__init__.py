"""Jobs: each reads its inputs, runs the operators, and writes results and quarantined rows to a folder."""
