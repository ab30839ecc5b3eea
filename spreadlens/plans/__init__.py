"""Jobs: each reads the post tables from a folder and returns or saves results."""
