"""Summary and revenue reports. Each takes an orders DataFrame and returns a report DataFrame."""
