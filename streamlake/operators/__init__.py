"""DataFrame -> DataFrame steps of the transaction and traffic jobs."""
