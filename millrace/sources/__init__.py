"""Message logs, input tables and generated records."""
