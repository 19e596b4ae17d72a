"""Sources and sinks: declared schemas, files, databases, report tables and the message outbox."""
