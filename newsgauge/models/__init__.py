"""Post classifiers and their training jobs."""
