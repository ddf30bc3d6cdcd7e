"""See the package docstring of xsmom."""
