"""Jobs over a data folder: each reads the stored tables it needs, composes the
operators and returns a lazy DataFrame (writers return their table read back)."""
