"""Named jobs. Each function takes ``(spark, tables_dir)``, reads the landed
tables it needs from that folder and returns its result as a DataFrame."""
