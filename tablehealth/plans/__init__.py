"""Multi-check plans: the suite, its sinks, spec-driven runs and histories."""
