"""DataFrame -> DataFrame operators for text analysis."""
