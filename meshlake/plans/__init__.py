"""Jobs: operators composed with their reads and writes, and the table policy they follow."""
