"""Writers: tables, text files, databases, HTTP endpoints and topics."""
