"""Multi-step batch jobs that read, transform and commit tables."""
