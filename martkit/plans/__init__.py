"""Jobs: spec-driven loads, registries and reports over the mart's tables."""
