"""Read-only reports on a message log, its consumer groups and its loaders."""
