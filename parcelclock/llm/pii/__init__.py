"""PII detection using validated patterns, plus a character-level tagger for what the patterns miss."""
