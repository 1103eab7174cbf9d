"""Reports, extracts, dashboard measures and batch jobs composed from the operators."""
