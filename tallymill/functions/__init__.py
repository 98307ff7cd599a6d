"""Session-independent column expressions for both batch and streaming queries."""
