"""DataFrame -> DataFrame operators of the receivables analytics."""
