"""Ready-to-run jobs over a folder of tables, and the SQL views they publish."""
