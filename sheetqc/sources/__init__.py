"""Table layout, scans and sinks."""
