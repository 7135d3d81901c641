"""DataFrame -> DataFrame operators over readings, registries and series."""
