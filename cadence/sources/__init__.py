"""Readers with declared schemas, the delivery CSV parser and file sinks."""
