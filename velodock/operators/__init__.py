"""DataFrame -> DataFrame operators of the availability pipeline."""
