"""Report pipelines composed from the operators, one module per subject."""
