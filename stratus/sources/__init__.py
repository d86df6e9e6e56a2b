"""Readers and writers: table folders, location lists, the exported lake and the table store."""
