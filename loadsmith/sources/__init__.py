"""Readers and writers: declared table schemas, XML parsing and the job sinks."""
