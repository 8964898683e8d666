"""Column expressions shared by the jobs: local time, speeds and travel times."""
