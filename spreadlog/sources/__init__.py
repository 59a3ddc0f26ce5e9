"""Readers and writers: raw log lines, the typed store, exports and JDBC."""
