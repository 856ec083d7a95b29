"""DataFrame -> DataFrame operators of the hourly jobs."""
