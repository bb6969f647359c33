"""Data sources and sinks: input directories, archives, delimited files and the warehouse."""
