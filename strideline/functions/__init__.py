"""Column expressions shared by the jobs: names and labels, header aliases, CSV
fields, feature lists and per-record normalisation."""
