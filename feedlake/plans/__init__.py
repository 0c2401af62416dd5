"""Ready-made jobs and reports.  Each takes ``(spark, raw_dir)``: a session and the
folder holding the raw feed tables, and returns a DataFrame."""
