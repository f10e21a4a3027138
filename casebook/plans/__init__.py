"""The jobs. Each public job takes (spark, tables_dir) and returns a DataFrame;
the DataFrame-level building blocks next to it take DataFrames."""
