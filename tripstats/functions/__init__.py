"""Column expressions: recodes of trip fields and probability functions."""
