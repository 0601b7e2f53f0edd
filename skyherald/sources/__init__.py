"""Data sources and sinks: table folders, input files, streaming inboxes and the store."""
