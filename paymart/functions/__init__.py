"""Column expressions shared by all jobs: typing rules and envelope reading."""
