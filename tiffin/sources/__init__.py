"""Readers and writers for table directories, CSV dumps, the warehouse and scratch storage."""
