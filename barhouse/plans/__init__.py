"""Layer jobs and reports: functions of (spark, tables_dir, ...) that return DataFrames."""
