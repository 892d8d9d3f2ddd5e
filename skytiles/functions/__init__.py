"""Column expressions: coordinate frames, cell arithmetic on one axis, great-circle geometry."""
