"""Readers and writers for typed tables, raw trip files, result files and incrementally updated tables."""
