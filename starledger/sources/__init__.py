"""Readers and writers: export tables, workbooks, fingerprints, the warehouse store."""
