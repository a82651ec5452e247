"""Reading and writing tables, COPY text dumps, databases and update scripts."""
