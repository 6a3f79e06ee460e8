"""Column expressions for dates, quantities, monetary amounts and reconciliation results."""
