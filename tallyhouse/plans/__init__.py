"""Plans that chain the operators: the in-memory model, stored loads and the job entry points."""
