"""Column expressions for answers, dates, labels and ratios."""
