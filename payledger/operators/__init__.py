"""DataFrame operators of the payroll load, grouped by stage."""
