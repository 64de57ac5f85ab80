"""Models trained on the link graph and on past runs, each evaluated on held-out data."""
