"""Column expressions shared by the jobs: hire times, CSV lines, names and file rules."""
