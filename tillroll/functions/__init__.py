"""Column expressions shared by the operators: predicates, dates, money, keys."""
