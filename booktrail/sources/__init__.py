"""Reading and writing tables and delivered files."""
