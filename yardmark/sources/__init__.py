"""Readers and writers for input directories, the table store, the raw zone and topics."""
