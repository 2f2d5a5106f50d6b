"""Column expressions: message text, payment JSON and log lines. All JVM-side, no UDFs."""
