"""DataFrame -> DataFrame operators over raw lines and trade records."""
