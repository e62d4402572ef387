"""Readers and writers for landed tables, delimited exports, Arrow IPC files and result stores."""
