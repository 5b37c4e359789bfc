"""DataFrame -> DataFrame operators of the warehouse, one module per concern."""
