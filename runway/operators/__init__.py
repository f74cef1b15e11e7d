"""DataFrame -> DataFrame operators over departure feeds and experiment tables."""
