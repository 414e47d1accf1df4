"""DataFrame operators: ordering, acceptance, cleaning, modelling, profiling, checks."""
