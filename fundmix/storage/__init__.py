"""Storage backends: versioned directories, the Spark catalog, SQL databases and the shared scratch directory."""
