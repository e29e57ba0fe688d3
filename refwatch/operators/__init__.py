"""DataFrame -> DataFrame building blocks of the audit and profiling jobs."""
