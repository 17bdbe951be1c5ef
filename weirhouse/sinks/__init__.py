"""Data lake sinks: tables with atomic commits, and the exports built on them."""
