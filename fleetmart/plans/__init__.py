"""Complete jobs over a folder of raw tables, one function per report or check."""
