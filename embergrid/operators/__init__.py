"""Analyses implemented as DataFrame transformations.

Two schemas are used throughout. *Points* have the columns `ts` (wall-clock time), `lat` and `lon`. *Counts* have one
integer column per lattice axis plus `cnt`, and are sparse: only non-empty cells have a row.
"""
