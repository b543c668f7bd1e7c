"""Reports that explain the audit's verdicts and track quality over time."""
