"""Jobs that read the input tables of a data folder and run one query each."""
