"""Multi-step batch jobs that publish their tables atomically: load, build, report, merge."""
