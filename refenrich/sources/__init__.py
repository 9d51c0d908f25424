"""Readers and writers: declared table schemas, topic envelopes, Avro and JSON."""
