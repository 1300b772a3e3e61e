"""Data sources and sinks: table directories, topics, bucket listings and the catalog."""
