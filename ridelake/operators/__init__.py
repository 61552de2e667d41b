"""Generic distributed operators with no transport-specific logic."""
