"""Reports and maintenance jobs composed from the operators."""
