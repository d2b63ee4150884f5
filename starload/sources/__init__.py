"""Feed sources: feed tables, raw feed files and lines, and relational tables."""
