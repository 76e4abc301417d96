"""Transitive links between media codes, beyond the single redirect hop that the report follows."""
