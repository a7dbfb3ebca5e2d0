"""Readers and writers: project tables, raw batch files, the ledger, batch files, publishing."""
