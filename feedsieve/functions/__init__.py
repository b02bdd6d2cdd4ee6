"""Column expressions for text cleaning, safe casting, headers and file formats."""
