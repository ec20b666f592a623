"""Storage for outputs and intermediate tables on any file system that Spark supports."""
