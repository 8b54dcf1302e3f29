"""General-purpose DataFrame operators used by the jobs. All handle data skew, so a hot key cannot overload one task."""
