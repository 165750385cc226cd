"""Reading and writing the warehouse's tables and the feed's files."""
