"""DataFrame -> DataFrame building blocks over the lead tables."""
