"""Column expressions shared by the jobs: semi-structured JSON, labels, numbers and scoring."""
