"""Readers and writers: feeds, JSON, HTTP JSON, JDBC and clustered table layouts."""
