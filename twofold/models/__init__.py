"""Models and their Spark training and inference jobs."""
