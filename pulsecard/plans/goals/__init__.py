"""Goal loading, assignment audits and attainment tracking."""
