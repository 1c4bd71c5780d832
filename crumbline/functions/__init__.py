"""Column expressions: line parsing, JSON decoding, tokenizing and report rendering."""
