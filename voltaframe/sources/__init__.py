"""Sources: table scans, landing JSON payloads and file streams, the registry."""
