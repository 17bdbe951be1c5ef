"""Call log analysis: request parsing, validation and data usage."""
