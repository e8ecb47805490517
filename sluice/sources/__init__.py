"""Reading, generating, parsing and publishing tables."""
