"""Output sinks: message brokers, tables and text reports."""
