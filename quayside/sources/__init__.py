"""Reading and writing at the edges: tables, files, topics, databases and the catalog."""
