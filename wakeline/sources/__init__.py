"""Readers for stored tables, archives, databases and topics."""
