"""Message sources: Kafka topics or landed Parquet envelopes, and consumer positions."""
