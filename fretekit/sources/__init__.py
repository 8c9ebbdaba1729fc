"""Readers and writers: the delivery export, the API landing, the micro-region dictionary, sinks."""
