"""Readers and writers: text files, tables, JDBC databases, topics and blobs."""
