"""Column functions: native expressions for cleaning and splitting text."""
