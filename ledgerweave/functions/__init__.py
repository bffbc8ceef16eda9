"""Column expressions shared by the jobs: text folding, value conversion, keys, calendar and similarity."""
