"""Jobs built from the operators: the load, reports, views, KPI routines, lookups."""
