"""Sources and sinks: the weather provider, landing directories, Parquet tables and relational databases."""
