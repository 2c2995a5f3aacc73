"""Message formats, topics and the tables that jobs read and write."""
