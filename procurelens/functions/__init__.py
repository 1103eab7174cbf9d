"""Column-expression helpers: shared business predicates and exact rounding."""
