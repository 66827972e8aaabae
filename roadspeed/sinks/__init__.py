"""Outputs: the append-only segment table, reject tables, text files and topics."""
