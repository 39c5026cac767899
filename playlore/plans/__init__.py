"""Multi-job pipelines over a single warehouse, ordered so that any run can be safely restarted."""
